"""Training completion metrics per user and per step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    posexplode,
    try_divide,
    zeroifnull,
)

from caudal.operators.combine import lookup
from caudal.plans.training.tracks import TRACK_KEY, size_or_zero, tracks_by_id
from caudal.sources.schemas import STEP_TOGGLES, TRACK_DOCS
from caudal.sources.tables import read_tables


def compute_step_states(toggles: DataFrame) -> DataFrame:
    """Compute the ``done`` flag per user and toggled step. Each toggle flips it, so event order does not matter."""
    step_key = ["user_id", *TRACK_KEY, "step_id"]
    deduplicated_toggles = toggles.select("toggle_id", *step_key).distinct()
    return deduplicated_toggles.groupBy(*step_key).agg(
        (count("*") % 2 == 1).alias("done")
    )


def compute_track_progress(toggles: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute the completion percentage per user and track, rounded half up to an integer.

    A track without steps gets 0. Steps since removed from the track still count, so the percentage can exceed 100.
    """
    done_counts = (
        compute_step_states(toggles)
        .groupBy("user_id", *TRACK_KEY)
        .agg(count_if("done").alias("steps_done"))
    )
    step_counts = tracks_by_id(
        documents, size_or_zero("track.steps").cast("long").alias("step_count")
    )
    percent = floor(try_divide(col("steps_done") * 100, "step_count") + 0.5)
    return lookup(done_counts, step_counts, TRACK_KEY).select(
        *done_counts.columns,
        zeroifnull("step_count").alias("step_count"),
        zeroifnull(percent).alias("percent_done"),
    )


def build_step_funnel(toggles: DataFrame, documents: DataFrame) -> DataFrame:
    """For each step, count the ``learners`` with any activity on its track and how many have completed the step."""
    step_states = compute_step_states(toggles)
    learner_counts = step_states.groupBy(*TRACK_KEY).agg(
        count_distinct("user_id").alias("learners")
    )
    done_counts = step_states.groupBy(*TRACK_KEY, "step_id").agg(
        count_if("done").alias("learners_done")
    )
    steps = (
        tracks_by_id(documents, col("track.steps.id").alias("step_ids"))
        .join(learner_counts, TRACK_KEY)
        .select(
            *TRACK_KEY, "learners", posexplode("step_ids").alias("index", "step_id")
        )
    )
    learners_done = zeroifnull("learners_done")
    return steps.join(done_counts, [*TRACK_KEY, "step_id"], "left").select(
        *TRACK_KEY,
        (col("index") + 1).alias("step_position"),
        "step_id",
        "learners",
        learners_done.alias("learners_done"),
        (learners_done / col("learners")).alias("done_share"),
    )


def completion_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every user's completion percentage per training track."""
    return compute_track_progress(
        *read_tables(spark, data_dir, STEP_TOGGLES, TRACK_DOCS)
    )


def track_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a step completion funnel for each track to show where learners drop off."""
    return build_step_funnel(*read_tables(spark, data_dir, STEP_TOGGLES, TRACK_DOCS))
