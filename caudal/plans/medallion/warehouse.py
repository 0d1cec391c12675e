"""Incrementally load source files from a landing directory into the transaction warehouse.

For each transaction, the latest valid record wins, ordered by batch date, then file name, then position in the file.
This ordering is independent of read time, so files may be redelivered, arrive out of order or be partially written.
When a batch date's files change, it is reprocessed and its earlier output is replaced, including any truncated lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date, when

from caudal.functions.dates import month_start
from caudal.operators.versions import latest_per_key
from caudal.plans.medallion.nightly import rejection_reason
from caudal.plans.nights import (
    Fingerprints,
    find_changed_nights,
    split_into_batches,
    is_in_nights,
    compute_night_fingerprints,
)
from caudal.plans.restating import DerivedTable
from caudal.plans.views import current_transactions, with_customer_columns
from caudal.sources.history import HistoryTable
from caudal.sources.landing import (
    write_ordered_landing_files,
    list_landed_files,
    read_numbered_lines,
)
from caudal.sources.records import FIELDS, parse_lines
from caudal.sources.schemas import TABLE_COLUMNS, CUSTOMERS, LANDED_LINES, TRANSACTIONS
from caudal.sources.storage import (
    resolve_bank_output_folder,
    materialize,
    restate_partitions,
)
from caudal.sources.tables import conform_to_schema, read_table, table_path

# source_file and batch_date are null for rows from the initial load.
_VERSION_FIELDS = {
    **TABLE_COLUMNS[TRANSACTIONS],
    "load_month": "date",
    "source_file": "string",
    "batch_date": "date",
}
# For ingested rows, row_id = batch date in epoch days * this multiplier + line number within that batch date.
_MAX_LINES_PER_NIGHT = 10**13
_ID_COLUMN = "transaction_id"


def _to_versions(df: DataFrame) -> DataFrame:
    return conform_to_schema(
        df.withColumn("load_month", month_start("load_date")), _VERSION_FIELDS
    )


def _resolve_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, with its merge ``outcome`` relative to the initial load."""
    fields = struct(*FIELDS)
    initial_fields = F.max(when(col("batch_date").isNull(), fields)).over(
        Window.partitionBy(_ID_COLUMN)
    )
    outcome = (
        when(col("batch_date").isNull(), "untouched")
        .when(col("started").isNull(), "inserted")
        .when(col("started") == fields, "confirmed")
        .otherwise("updated")
    )
    latest_df = latest_per_key(
        versions.withColumn("started", initial_fields), [_ID_COLUMN], ["batch_date"]
    )
    return latest_df.withColumn("outcome", outcome).drop("started", "batch_date")


class Warehouse:
    """Manages the current transactions, their version history and the quarantine table of rejected lines.

    Transactions are partitioned by load month and stored under the standard table name, so ``folder`` can serve as the
    data directory of any other job. A merge rewrites only the partitions in which it inserts or supersedes a row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.quarantine_path = f"{folder}/rejected_lines"
        versions = HistoryTable(
            spark,
            f"{folder}/warehouse_versions",
            _VERSION_FIELDS,
            _ID_COLUMN,
            "batch_date",
        )
        path = table_path(folder, TRANSACTIONS)
        self.table = DerivedTable(
            versions,
            _resolve_current_versions,
            "load_month",
            path,
            f"{folder}/warehouse_progress",
        )

    def start_from(self, transactions: DataFrame) -> None:
        """Run the initial load of existing transactions, if not already done. Ingested records take precedence."""
        if not self.table.log.batches:
            self.table.take_in(_to_versions(current_transactions(transactions)), [], {})

    def load(
        self, landing_dir: str, customers: DataFrame, nights_per_batch: int
    ) -> None:
        """Merge every batch date in the landing directory whose files are new or have changed in size."""
        fingerprints = compute_night_fingerprints(
            list_landed_files(self._spark, landing_dir), ["file_name", "bytes"]
        )
        for nights in split_into_batches(
            find_changed_nights(fingerprints, self.table.log.finished), nights_per_batch
        ):
            self._merge(
                read_numbered_lines(
                    self._spark, landing_dir, is_in_nights(nights), ["batch_date"]
                ),
                customers,
                nights,
            )

    def _merge(
        self, lines: DataFrame, customers: DataFrame, nights: Fingerprints
    ) -> None:
        enriched_df = with_customer_columns(
            parse_lines(lines), customers, lit(True).alias("customer_known")
        )
        checked_df = materialize(
            enriched_df.withColumn("reason", rejection_reason()).drop("customer_known")
        )
        restate_partitions(
            checked_df.filter(col("reason").isNotNull()),
            self.quarantine_path,
            "batch_date",
            nights,
        )
        lineage = {
            "row_id": unix_date("batch_date").cast("long") * _MAX_LINES_PER_NIGHT
            + col("line_id"),
            "load_date": col("batch_date"),
            "source_file": col("file_name"),
        }
        valid_df = checked_df.filter(col("reason").isNull()).withColumns(lineage)
        versions = _to_versions(latest_per_key(valid_df, [_ID_COLUMN, "batch_date"]))
        self.table.take_in(materialize(versions), nights, nights)

    def outcomes(self) -> DataFrame:
        """Return each transaction with its latest source file and its merge outcome relative to the initial load."""
        return self.table.read().select(*FIELDS, "source_file", "outcome")


def landing_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    nights_per_batch: int = 5,
) -> DataFrame:
    """Upsert landing files into the warehouse: insert new transactions, apply corrections and settle pending ones.

    ``landing_dir`` contains files laid out as ``batch_date=<date>/<name>``. If it is omitted, the files are first
    restored from the landed lines table.
    """
    folder = resolve_bank_output_folder(spark, out_dir, data_dir)
    if landing_dir is None:
        landing_dir = f"{folder}/restored_landing"
        write_ordered_landing_files(
            read_table(spark, data_dir, LANDED_LINES), landing_dir
        )
    warehouse = Warehouse(spark, folder)
    warehouse.start_from(read_table(spark, data_dir, TRANSACTIONS))
    warehouse.load(
        landing_dir, read_table(spark, data_dir, CUSTOMERS), nights_per_batch
    )
    return warehouse.outcomes()
