"""Tests for sequence packing: bin selection against brute force, and a round trip from sequences to documents."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from caudal.llm.packing import Piece, SumOfSquaresPacker, pack_sequences, pack_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import get_executed_plan, collect_dicts


def make_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, 0, length, np.arange(length))


def test_placement_minimises_sum_of_squares():
    capacity, rng, level_counts = 12, random.Random(5), Counter()
    packer = SumOfSquaresPacker(capacity)

    def simulate_placement(level: int, length: int) -> Counter:
        return (
            level_counts
            - Counter([level])
            + Counter([level + length] if level + length < capacity else [])
        )

    for doc_id in range(2_000):
        length = rng.randrange(1, capacity)
        feasible_levels = [
            level for level in [0, *level_counts] if level + length <= capacity
        ]
        best_level = min(
            feasible_levels,
            key=lambda level: (
                sum(count**2 for count in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        assert (packer.place(make_piece(doc_id, length)) is not None) == (
            best_level + length == capacity
        )
        level_counts = simulate_placement(best_level, length)


def test_buffering_and_padding_are_bounded_when_no_two_pieces_fit_together(monkeypatch):
    monkeypatch.setattr("caudal.llm.packing.TOKENS_IN_OPEN_WINDOWS", 6_000)
    pieces = (make_piece(doc_id, 60) for doc_id in range(1_000))
    sequences = pack_sequences(pieces, capacity=100, least_gap=1)
    first_sequence = next(sequences)
    assert next(pieces).doc_id == 101
    lengths = [
        sum(len(piece.ids) for piece in sequence)
        for sequence in [first_sequence, *sequences]
    ]
    assert (
        sum(lengths) == 999 * 60
        and max(lengths) == 100
        and sum(lengths) > 0.98 * 100 * len(lengths)
    )


@pytest.mark.parametrize("capacity", [1, 256])
def test_every_token_round_trips_through_exactly_one_piece(
    spark, encoder, encode, capacity
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 50 * capacity),
        *(random_text(seed, seed % 90) for seed in range(2 * capacity)),
    ]
    sequences = collect_dicts(
        pack_documents(
            documents(spark, texts), encoder, capacity, end_id=7, pad_id=9, least_gap=4
        )
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence["token_ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset and piece["length"] > 0
            tokens_by_doc[piece["doc_id"], piece["doc_tokens"]] += enumerate(
                token_ids[offset:][: piece["length"]], piece["start"]
            )
            offset += piece["length"]
        assert offset == sequence["n_tokens"] and token_ids[offset:] == [9] * (
            capacity - offset
        )
    expected = [[*encode(text), 7] for text in texts]
    reconstructed = {
        doc_key: sorted(indexed_tokens)
        for doc_key, indexed_tokens in tokens_by_doc.items()
    }
    assert reconstructed == {
        (doc_id, len(token_ids)): list(enumerate(token_ids))
        for doc_id, token_ids in enumerate(expected)
    }
    assert sum(map(len, expected)) > 0.98 * capacity * len(sequences)


def test_packs_rows_with_duplicate_and_null_ids_without_a_shuffle(spark, encoder):
    packed_df = pack_documents(
        documents(spark, [{"doc_id": doc_id, "text": "a"} for doc_id in (1, 1, None)]),
        encoder,
    )
    assert Counter(
        piece["doc_id"] for row in collect_dicts(packed_df) for piece in row["pieces"]
    ) == {1: 2, None: 1}
    assert "Exchange" not in get_executed_plan(packed_df)
