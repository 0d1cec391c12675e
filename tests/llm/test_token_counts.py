"""Tests that token counts merged from chunks match those from encoding each text in full."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caudal.llm.encoders import TOKENIZER_DIR_ENV_VAR, load_encoder
from caudal.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import collect_tuples

FRAGMENTS = [*"   \n\t\u00a0\u2003éà漢😀'.", "the", "12", "'s", "<|endoftext|>"]


def random_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def make_reference_counter(filename: str):
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], filename)
    if filename.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_rank_based_bpe_matches_reference_tokenizer(encoder, encode):
    unicode_chars = [
        chr(code_point)
        for code_point in [*range(0x3100), *range(0x3100, 0x32000, 61)]
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "",
        "a" * 499,
        "a" * 5_000,
        " " * 5_000,
        *random_texts(3_000, 30),
        *(f"a{c}1 {c}." for c in unicode_chars),
    ]
    assert [
        token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))
    ] == list(map(encode, texts))


def test_segmented_encoding_preserves_token_ids_for_unusual_texts(
    encoder, encode, monkeypatch
):
    monkeypatch.setattr("caudal.llm.encoders.STRETCH_CHARS", 5)
    texts = [f"{text}\ue000 {random_text(1, 9)}" for text in random_texts(300, 80)]
    assert [
        token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))
    ] == list(map(encode, texts))


@pytest.mark.parametrize(
    ("file", "proven"),
    [
        ("byte_bpe_50k.json", True),
        ("piece_bpe_32k.model", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_counts_are_exact_for_any_chunk_boundary(spark, file, proven):
    """The repeated-letter run and the text without spaces can only be counted after widening the overlap."""
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(40, 300),
        f"{random_text(1, 20)} {'a' * 151} {random_text(2, 20)}",
        "漢字" * 150,
    ]
    texts += [
        random_text(3, 40)[:length] for length in (63, 64, 65, 80, 81, 128, 144, 145)
    ]
    rows = [*texts, *[{"doc_id": None, "text": random_text(4, 50)}] * 2]
    encoder = load_encoder(spark, file)
    reference_count = make_reference_counter(file)
    assert encoder.cuts_at_spaces == proven
    id_text_pairs = [
        *[(None, random_text(4, 50))] * 2,
        *enumerate(text or "" for text in texts),
    ]
    expected = [
        (doc_id, len(text.encode()), reference_count(text))
        for doc_id, text in id_text_pairs
    ]
    assert (
        collect_tuples(
            count_tokens(documents(spark, rows), encoder, chunk_chars=64, overlap=16)
        )
        == expected
    )


def test_chunks_without_spaces_are_merged_at_punctuation(
    spark, encoder, encode, monkeypatch
):
    """Overlap widening is patched to fail, so the initial overlaps must be sufficient."""
    monkeypatch.setattr("caudal.llm.token_counts.WIDENING", None)
    snippets = [
        "漢字を書く、仮名も。",
        '{"id":17,"tags":["é"]},',
        "ab<|endoftext|>c,d,e,f",
        "it's\nwe'll\n",
    ]
    texts = [snippet * 60 for snippet in snippets]
    counts_df = count_tokens(
        documents(spark, texts), encoder, chunk_chars=61, overlap=20
    )
    assert [count for _, count in collect_tuples(counts_df, "doc_id", "n_tokens")] == [
        len(encode(text)) for text in texts
    ]


def test_splitting_at_safe_boundary_preserves_token_ids(encoder, encode):
    for text in (text.replace("<|", "。") for text in random_texts(500, 60)):
        assert all(
            encode(text[:boundary]) + encode(text[boundary:]) == encode(text)
            for boundary in encoder.fresh_starts(text)
        )


def test_overlap_possibly_inside_added_token_has_no_safe_boundary(encoder):
    assert encoder.fresh_starts("text|") == []


def test_counts_very_long_text_with_default_settings(cluster, encoder, encode):
    text = random_text(5, 60_000)
    assert collect_tuples(
        count_tokens(documents(cluster, [text]), encoder), "n_tokens"
    ) == [(len(encode(text)),)]
