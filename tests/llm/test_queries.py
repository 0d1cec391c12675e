"""Tests for the operators with their production settings, on the sample corpus and on empty tables."""

import runpy
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from caudal.llm import queries
from caudal.llm.corpus import SCHEMAS, read_corpus
from caudal.llm.fingerprints import fingerprint_documents, diff_fingerprints
from caudal.sources.tables import table_path
from caudal.statements import load_job_sql
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_dicts,
    read_input_rows,
    collect_tuples,
)


def edits(spark, data_dir):
    fingerprints_df = fingerprint_documents(read_corpus(spark, data_dir))
    return diff_fingerprints(fingerprints_df, fingerprints_df)


ALL_QUERIES = [
    corpus_pipeline.run,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.near_duplicate_classes,
    edits,
    queries.boilerplate_free_texts,
    queries.token_counts,
    queries.url_verdicts,
    queries.source_mix,
    queries.language_model_scores,
    queries.chat_samples,
    queries.boilerplate_free_pages,
    queries.spelling_variants,
    queries.hard_negatives,
    queries.semantic_duplicate_classes,
    queries.semantic_duplicate_recall,
]


@pytest.fixture(scope="module")
def results_without_input(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for table, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), table_path(data_dir, table))
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(lambda job: collect_dicts(job(spark, data_dir)), job)
            for job in ALL_QUERIES
        }


@pytest.mark.parametrize("job", ALL_QUERIES)
def test_empty_tables_return_no_rows(results_without_input, job):
    assert results_without_input[job].result() == []


@pytest.mark.parametrize(
    "job", [queries.boilerplate_free_texts, queries.near_duplicate_classes]
)
def test_query_matches_reference_sql(spark, small, job):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(small, "documents")).create_view("documents")
        assert_same_rows(
            job(spark, small), connection.sql(load_job_sql(job)).to_arrow_table()
        )


def test_quality_verdicts_match_labels(spark, small):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_verdicts(spark, small))
    }
    labelled_rows = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_input_rows(small, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for row, quality in labelled_rows
                if quality and row["n_words"] >= 10
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [
                row["kept"]
                for row, quality in labelled_rows
                if quality and not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert (
        np.mean([row["kept"] for row, quality in labelled_rows if not quality]) < 0.02
    )


def test_packed_pieces_have_correct_checksums_and_little_padding(spark, tiny, encode):
    token_ids = {
        row["doc_id"]: np.array([*encode(row["text"]), 0], "<u4")
        for row in read_input_rows(tiny, "documents")
    }
    pieces = collect_tuples(
        queries.packed_pieces(spark, tiny),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
    )
    assert all(
        checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        for doc_id, start, length, checksum, _ in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(piece[2] for piece in pieces)
        == total_tokens
        > 0.99 * 1024 * len({piece[4] for piece in pieces})
    )


def test_language_model_outperforms_baseline_on_held_out_documents(spark, small):
    rows = collect_dicts(queries.language_model_scores(spark, small))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1)
        for row in rows
    )
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_cli_help_lists_queries(monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["caudal.llm", "--help"])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("caudal.llm")
    assert "near_duplicate_classes" in capsys.readouterr().out
