"""Tables derived incrementally from a load history, rewriting only the partitions that a load affects.

Every step is idempotent, since it overwrites whole partitions with data derived from the history. The affected periods
are recorded before the history changes, and the nightly loads are checkpointed last. After a failure at any point, the
next run can therefore find both the pending loads and the partitions still to be rewritten. The first batch does not
record its periods: it builds the whole table, and does so again if it is interrupted.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caudal.operators.bounded import collect_distinct_values
from caudal.operators.combine import union_by_name
from caudal.plans.nights import Fingerprints, CheckpointLog, is_in_nights
from caudal.sources.history import HistoryTable
from caudal.sources.storage import (
    materialize,
    read_parquet_or_empty,
    restate_partitions,
)


class DerivedTable:
    """A Parquet table at ``path`` that holds ``transform(history)``, partitioned by the date column ``period_column``.

    The history must have the same column. A period's rows must depend only on the keys that have a version in that
    period, and ``transform`` receives all versions of those keys. Job progress is stored in ``checkpoint_dir``.

    If ``compare_first`` is set, unchanged partitions are not rewritten. This suits small aggregate tables.
    """

    def __init__(
        self,
        history: HistoryTable,
        transform: Callable[[DataFrame], DataFrame],
        period_column: str,
        path: str,
        checkpoint_dir: str,
        compare_first: bool = False,
    ):
        self.history, self.path = history, path
        self._derive = transform
        self._period = period_column
        self._progress = checkpoint_dir
        self._compare_first = compare_first
        self.log = CheckpointLog(history.spark, f"{checkpoint_dir}/finished_nights")

    def read(self) -> DataFrame:
        """Read the stored table."""
        return read_parquet_or_empty(
            self.history.spark, self.path, self._derive(self.history.read()).schema
        )

    def take_in(
        self, versions: DataFrame, loads: Collection, nights: Fingerprints
    ) -> None:
        """Replace the rows previously ingested by ``loads`` with ``versions``, and checkpoint ``nights`` as finished.

        Every period that has ever held a key from the old or new rows is rewritten, including periods that a
        correction moved a key out of. The first batch reads ``versions`` once. Later batches read it several times,
        so callers should materialize it.
        """
        history = self.history
        period_column = self._period
        if self.log.batches:
            periods = self._note_periods(versions, loads)
            history.replace(versions, loads)
            is_affected = is_in_nights(periods, period_column)
            source_versions = history.versions_of_keys_with(is_affected)
        else:
            periods = collect_distinct_values(self.read(), period_column)
            history.replace(versions, loads)
            is_affected = col(period_column).isNotNull()
            source_versions = history.read().filter(col(history.key).isNotNull())

        derived = self._derive(source_versions).filter(is_affected)
        if self._compare_first:
            derived = materialize(derived)
            existing = self.read().filter(is_affected)
            periods = collect_distinct_values(
                union_by_name(
                    [derived.exceptAll(existing), existing.exceptAll(derived)]
                ),
                period_column,
            )
            derived = derived.filter(is_in_nights(periods, period_column))
        restate_partitions(derived, self.path, period_column, periods)
        self.log.record(nights)

    def _note_periods(self, versions: DataFrame, loads: Collection) -> list[date]:
        """Record the periods that this batch affects, and return them with any recorded by an interrupted attempt."""
        history = self.history
        period_column = self._period
        prior_versions = history.versions_of(
            union_by_name([versions, history.brought_by(loads)])
        )
        periods_path = f"{self._progress}/changed_periods/batch_no={self.log.batches}"
        union_by_name([versions, prior_versions]).select(
            period_column
        ).distinct().write.parquet(periods_path, mode="append")
        return collect_distinct_values(
            read_parquet_or_empty(history.spark, periods_path, f"{period_column} date"),
            period_column,
        )
