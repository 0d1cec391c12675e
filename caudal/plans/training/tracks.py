"""Parsing and lookup of training tracks in JSON catalogues."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    posexplode,
    to_json,
    transform,
    try_variant_get,
    zeroifnull,
)

from caudal.functions.parsing import parse_json_record
from caudal.operators.versions import latest_per_key
from caudal.sources.schemas import STEP_TOGGLES, TRACK_DOCS
from caudal.sources.tables import read_table, read_tables

TRACK_KEY = ["doc_id", "track_id"]

TRACK_SCHEMA = """
    struct<
        id string, title string, subtitle string, description string, icon string, color string,
        estimatedMinutes bigint, participantCount bigint,
        steps array<struct<
            id string, stepNumber bigint, title string, description string,
            prompt string, expectedOutput string, warningNote string, tips array<string>>>,
        faq array<struct<question string, answer string>>>
"""


def size_or_zero(array_col: str) -> Column:
    """Return the size of an array column, or 0 if it is null."""
    return zeroifnull(array_size(array_col))


def parse_tracks(body: Column) -> Column:
    """Parse a JSON catalogue into an array of track structs.

    A malformed document yields no tracks. In a valid document, a value of the wrong type becomes null without
    affecting the enclosing array or sibling values.
    """
    track_variants = parse_json_record(body, "tracks array<variant>")["tracks"]
    typed_tracks = transform(
        track_variants, lambda track: try_variant_get(track, "$", TRACK_SCHEMA)
    )
    # Variant parsing rejects duplicate keys, so fall back to parsing directly with the struct schema.
    return coalesce(
        typed_tracks, parse_json_record(body, f"tracks array<{TRACK_SCHEMA}>")["tracks"]
    )


def explode_tracks(documents: DataFrame) -> DataFrame:
    """Return one row per track with ``doc_id``, 1-based ``track_position``, ``track_id`` and the ``track`` struct."""
    return documents.select(
        "doc_id", posexplode(parse_tracks(col("body"))).alias("index", "track")
    ).select(
        "doc_id",
        (col("index") + 1).alias("track_position"),
        col("track.id").alias("track_id"),
        "track",
    )


def tracks_by_id(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` for each track, deduplicating by document and track ID and keeping the last occurrence."""
    tracks = explode_tracks(documents).select(*TRACK_KEY, "track_position", *columns)
    return latest_per_key(tracks, TRACK_KEY, ["track_position"])


def look_up_tracks(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Left join the distinct requested document and track IDs to the track details, adding a ``found`` flag."""
    details = tracks_by_id(
        documents,
        col("track.title"),
        size_or_zero("track.steps").alias("step_count"),
        size_or_zero("track.faq").alias("faq_count"),
        concat_ws(",", "track.steps.id").alias("step_ids"),
        to_json("track").alias("track_json"),
    )
    joined = requests.select(*TRACK_KEY).distinct().join(details, TRACK_KEY, "left")
    found = col("track_position").isNotNull().alias("found")
    return joined.select(*TRACK_KEY, found, *details.drop(*TRACK_KEY).columns)


def track_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a summary of every track in the training catalogues."""
    return explode_tracks(read_table(spark, data_dir, TRACK_DOCS)).select(
        "doc_id",
        "track_position",
        "track_id",
        *[
            f"track.{field}"
            for field in ("title", "subtitle", "description", "icon", "color")
        ],
        col("track.estimatedMinutes").alias("estimated_minutes"),
        size_or_zero("track.steps").alias("step_count"),
        zeroifnull("track.participantCount").alias("participant_count"),
    )


def track_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the full record of every track referenced in the toggle log, and flag unmatched IDs."""
    return look_up_tracks(*read_tables(spark, data_dir, STEP_TOGGLES, TRACK_DOCS))
