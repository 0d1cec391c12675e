"""Change detection and checkpointing for incremental jobs that process nightly loads.

Late data can arrive at any time, so a night is never considered final. A job records a *fingerprint* for each night
it processes, and reprocesses the night whenever the source fingerprint changes.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode_outer,
    expr,
    from_json,
    lit,
    max_by,
    struct,
)

from caudal.operators.bounded import collect_distinct_values
from caudal.sources.storage import read_parquet_or_empty

# Maps an ISO date to [row count, checksum of the key columns].
Fingerprints = dict[str, list[int]]

_FINGERPRINTS_TYPE = "map<string, array<bigint>>"


def compute_night_fingerprints(
    df: DataFrame, key_columns: Sequence[str], date_column: str = "batch_date"
) -> Fingerprints:
    """Return the fingerprint of each night, oldest first. Only ``date_column`` and ``key_columns`` are read."""
    stats_df = df.groupBy(date_column).agg(
        count("*").alias("rows"), F.sum(F.hash(*key_columns)).alias("checksum")
    )
    return {
        str(day): fingerprint
        for day, *fingerprint in collect_distinct_values(
            stats_df.dropna(), struct(*stats_df.columns)
        )
    }


def find_changed_nights(
    current: Fingerprints,
    processed: Mapping[str, list[int]],
    through: date | None = None,
) -> Fingerprints:
    """Return the nights up to and including ``through`` whose fingerprint is new or differs from ``processed``."""
    candidates = [
        night for night in current if through is None or night <= through.isoformat()
    ]
    return {
        night: current[night]
        for night in candidates
        if current[night] != processed.get(night)
    }


def split_into_batches(
    nights: Fingerprints, nights_per_batch: int
) -> list[Fingerprints]:
    """Split a backlog into batches to amortize fixed overhead while limiting the work lost to an interruption."""
    if nights_per_batch < 1:
        raise ValueError("a batch needs at least one night")
    items = list(nights.items())
    return [
        dict(items[start : start + nights_per_batch])
        for start in range(0, len(items), nights_per_batch)
    ]


def is_in_nights(
    nights: Collection[date | str], date_column: str = "batch_date"
) -> Column:
    """Return a predicate that matches rows from the given nights and supports file pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in nights)
    return expr(f"{date_column} IN ({date_literals})") if nights else lit(False)


class CheckpointLog:
    """A small checkpoint table with one row per completed batch, holding the fingerprints of its nights.

    A batch is committed after all its other writes, so an interrupted batch is retried with the same batch number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        log_df = read_parquet_or_empty(
            spark, path, f"batch_no int, nights {_FINGERPRINTS_TYPE}"
        )
        nights_df = log_df.select(
            "batch_no", explode_outer("nights").alias("night", "mark")
        ).fillna("", "night")
        latest_df = nights_df.groupBy("night").agg(
            F.max("batch_no").alias("last"), max_by("mark", "batch_no").alias("mark")
        )
        checkpoints = collect_distinct_values(
            latest_df, struct("night", "last", "mark")
        )
        self.batches: int = max((row.last + 1 for row in checkpoints), default=0)
        self.finished: Fingerprints = {
            row.night: row.mark for row in checkpoints if row.night
        }

    def last_night(self) -> date | None:
        """Return the latest processed night, or None if there is none."""
        return date.fromisoformat(max(self.finished)) if self.finished else None

    def record(self, nights: Fingerprints) -> None:
        """Commit the next batch, using the current value of ``batches`` as its batch number."""
        entry = {
            "batch_no": lit(self.batches),
            "nights": from_json(lit(json.dumps(nights)), _FINGERPRINTS_TYPE),
        }
        self._spark.range(1, numPartitions=1).withColumns(entry).drop(
            "id"
        ).write.parquet(self._path, mode="append")
        self.batches += 1
        self.finished |= nights
