"""Helpers for generating synthetic text and test DataFrames."""

import math
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caudal.llm.corpus import SCHEMAS
from tests.support import NAN, make_df

_SYLLABLES = [
    "an",
    "ber",
    "ci",
    "dol",
    "en",
    "fu",
    "gé",
    "ho",
    "is",
    "ka",
    "lum",
    "mo",
    "ne",
    "or",
    "pa",
    "ti",
]
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]

# Synthetic texts that are null or blank, or contain unusual whitespace or special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS\n",
    " É é\u00a0\u2003 x\x1c y\x85 😀 \x00 z\u3000 ",
    "it's a  <|endoftext|> b<|endoftext|>\n\n c 're",
]

# Embeddings that are null, empty or all zeros, or contain null, non-finite or very large values.
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 6,
    *([1.0] * 5 + [last] for last in (None, NAN, -math.inf)),
    [1e30] * 6,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "join_key",
    "row_key",
    "KEPT",
    "kept_lines",
    "boilerplate",
    "copies",
    "size",
    "place",
    "row",
    "site",
    "a.b",
]
CONFLICTING_COLUMNS += [
    "address",
    "shelf",
    "trees",
    "key",
    "member",
    "vector",
    "score",
    "word",
]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts or dicts, plus conflicting columns. Ids default to the row index."""
    records = [
        {"doc_id": i, **(row if isinstance(row, dict) else {"text": row})}
        for i, row in enumerate(rows)
    ]
    return (
        make_df(spark, SCHEMAS["documents"], records)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from (id, vector, label) rows, plus conflicting columns."""
    return (
        make_df(spark, SCHEMAS["embeddings"], rows)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )
