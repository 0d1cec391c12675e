"""Tokenizer wrappers, loaded once on the driver and broadcast to the executors.

Both encoders match their library's default encoding, without BOS/EOS tokens, truncation or padding.
``cuts_at_spaces`` is true if the tokenizer definition guarantees that no token or merge crosses a space that follows
a visible character. ``fresh_starts`` returns all guaranteed safe split points in a span of text: positions where the
text on one side cannot affect the tokens on the other.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from caudal.llm.batches import release_memory

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
STRETCH_CHARS = 65_536

# The pre-tokenization pattern of byte-level tokenizers, and the bytes that map to themselves in their vocabularies.
# The remaining bytes map to code points starting at 256.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Very long runs, which are slow to merge by rank, and recent Unicode characters that libraries may classify differently.
_UNUSUAL_TEXT_PATTERN = r"[^ ]{500}| {500}|[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"

_WORD_GAP_PATTERN = re.compile(r"(?<=[\w!-~])(?= [\w!-~])")
# The byte-level pattern also never joins a letter or number with a following line break or punctuation mark. This gives
# split points in text without spaces, so full-width Chinese and Japanese punctuation is included alongside ASCII.
_WORD_END_PATTERN = re.compile(
    rf"{_WORD_GAP_PATTERN.pattern}|(?<=[^\W_])(?=[\t\n\r!-/:-@\[-`{{-~、。，！？：；])"
)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a standard byte-level tokenizer with no normalizer and no whitespace-sensitive added tokens.

    These are safe to split at spaces: no branch of the byte-level pattern matches a space after a visible character,
    and none uses lookbehind.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_space_sensitive_tokens = any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config["added_tokens"]
    )
    return (
        uses_byte_level_regex
        and config["normalizer"] is None
        and not has_space_sensitive_tokens
    )


def _to_tiktoken(
    tokenizer: tokenizers.Tokenizer, config: dict
) -> tiktoken.Encoding | None:
    """Convert to a tiktoken encoding, which is five times as fast. Return None if equivalence isn't guaranteed.

    Rank-based and pair-based merging are equivalent if ids increase in merge order and every token encodes to itself.
    """
    model = config["model"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    if not _is_plain_byte_level(config) or config["pre_tokenizer"]["add_prefix_space"]:
        return None
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or any(
            token in other != token for token in added_tokens for other in added_tokens
        )
    ):
        return None
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    merged_tokens = [left + right for left, right in model["merges"]]
    ids = {
        token: model["vocab"].get(token)
        for token in [*map(chr, [*_VISIBLE_BYTES, *byte_decoder]), *merged_tokens]
    }
    ids_in_merge_order = all(
        ids[earlier] < ids[later] for earlier, later in pairwise(merged_tokens)
    )
    if not ids_in_merge_order or any(
        [piece.id for piece in tokenizer.model.tokenize(token)] != [ids[token]]
        for token in ids
    ):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in ids.items()
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _split_at_word_boundaries(text: str) -> Iterator[str]:
    """Yield chunks of the text, splitting at the first space between words after every ``STRETCH_CHARS`` code points."""
    start = 0
    while match := _WORD_GAP_PATTERN.search(text, start + STRETCH_CHARS):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


class HuggingFaceEncoder:
    """Encoder backed by a Hugging Face ``tokenizers`` ``.json`` file."""

    def __init__(self, spark: SparkSession, path: Path):
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._ranks = spark.sparkContext.broadcast(_to_tiktoken(tokenizer, config))
        self._longest_added = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self.cuts_at_spaces = _is_plain_byte_level(config)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text.

        The ``tokenizers`` library needs about 100 times the text size in memory, so long texts are passed to it in
        chunks when the tiktoken conversion has shown that splitting doesn't change the ids.
        """
        fast_encoding = self._ranks.value
        unusual_flags = pc.match_substring_regex(
            texts, _UNUSUAL_TEXT_PATTERN
        ).to_pylist()
        for text, is_unusual in zip(texts.to_pylist(), unusual_flags, strict=True):
            if fast_encoding is None:
                yield self._by_library(text)
            elif is_unusual:
                yield np.concatenate(
                    [
                        self._by_library(chunk)
                        for chunk in _split_at_word_boundaries(text)
                    ]
                )
            else:
                yield fast_encoding.encode_to_numpy(text, allowed_special="all")

    def _by_library(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.value.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offset of each token, in code points."""
        return self._tokenizer.value.encode(text, add_special_tokens=False).offsets

    def fresh_starts(self, overlap: str) -> list[int]:
        """Return the positions in the overlap where two chunks can be spliced, if both have a token boundary there.

        An added token may contain punctuation, so the overlap must be long enough for one chunk to contain it in full.
        """
        if not self.cuts_at_spaces or len(overlap) < self._longest_added:
            return []
        return [match.start() for match in _WORD_END_PATTERN.finditer(overlap)]


class SentencePieceEncoder:
    """Encoder backed by a ``sentencepiece`` ``.model`` file."""

    def __init__(self, spark: SparkSession, path: Path):
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        self._model = spark.sparkContext.broadcast(model)
        pieces = (
            model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size())
        )
        self.cuts_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        return (
            np.array(self._model.value.encode(text), np.uint32)
            for text in texts.to_pylist()
        )

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offset of each token, in code points."""
        return self._model.value.encode(text, out_type="offset_mapping")["offsets"]

    def fresh_starts(self, overlap: str) -> list[int]:
        """Return the positions in the overlap where two chunks can be spliced, if both have a token boundary there."""
        return (
            [match.start() for match in _WORD_GAP_PATTERN.finditer(overlap)]
            if self.cuts_at_spaces
            else []
        )


Encoder = HuggingFaceEncoder | SentencePieceEncoder


def load_encoder(spark: SparkSession, file: str) -> Encoder:
    """Load a tokenizer from a local file. A bare file name is resolved against the ``TOKENIZER_DIR`` directory."""
    path = (
        Path(file)
        if os.path.dirname(file)
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], file)
    )
    encoder = (SentencePieceEncoder if path.suffix == ".model" else HuggingFaceEncoder)(
        spark, path
    )
    release_memory()
    return encoder
