"""Tests for the training track jobs, using Python's JSON parser as the reference."""

import json

import pytest

from caudal import jobs
from caudal.sources.schemas import STEP_TOGGLES, TRACK_DOCS
from tests.support import collect_dicts, read_input_rows, collect_tuples, write_tables


def parse_tracks(body: str) -> list:
    try:
        return json.loads(body).get("tracks") or []
    except (ValueError, AttributeError):
        return []


def parse_declared_fields(text: str):
    def drop_null_and_undeclared(fields: dict) -> dict:
        return {
            name: value
            for name, value in fields.items()
            if value is not None and name != "owner"
        }

    return json.loads(text, object_hook=drop_null_and_undeclared)


@pytest.mark.parametrize("bank", ["small", "awkward"])
def test_lookup_returns_last_track_with_matching_id(spark, request, bank):
    data_dir = request.getfixturevalue(bank)
    expected_tracks = {
        (document["doc_id"], (track or {}).get("id")): (position, track)
        for document in read_input_rows(data_dir, TRACK_DOCS)
        for position, track in enumerate(parse_tracks(document["body"]), start=1)
    }
    rows = collect_dicts(jobs.track_lookup(spark, data_dir))
    results = {(row.pop("doc_id"), row.pop("track_id")): row for row in rows}
    assert len(results) == len(rows) and {row["found"] for row in rows} == {True, False}
    assert set(results) == {
        (toggle["doc_id"], toggle["track_id"])
        for toggle in read_input_rows(data_dir, STEP_TOGGLES)
    }
    for key, result in results.items():
        assert result.pop("found") == (key in expected_tracks)
        if key not in expected_tracks:
            assert set(result.values()) == {None}
            continue
        position, track = expected_tracks[key]
        steps = track.get("steps") or []
        assert parse_declared_fields(result.pop("track_json")) == parse_declared_fields(
            json.dumps(track)
        )
        assert result == {
            "track_position": position,
            "title": track.get("title"),
            "step_count": len(steps),
            "faq_count": len(track.get("faq") or []),
            "step_ids": ",".join(
                step["id"] for step in steps if step and step["id"] is not None
            ),
        }


def test_completion_percentage_rounds_half_up(spark, tmp_path):
    body = json.dumps(
        {"tracks": [{"id": "t", "steps": []}, {"id": "t", "steps": [{}] * 8}]}
    )
    toggles = [
        {"user_id": 1, "doc_id": 1, "track_id": "t", "step_id": step} for step in "abb"
    ]
    toggles.append(toggles[0] | {"toggle_id": 1})
    data_dir = write_tables(tmp_path, track_docs=[{"body": body}], step_toggles=toggles)
    assert collect_tuples(jobs.completion_progress(spark, data_dir)) == [
        (1, 1, "t", 1, 8, 13)
    ]
