"""Nightly pipeline that loads landed lines through the bronze, silver and gold layers.

Every step is idempotent. Bronze, quarantine and silver are partitioned by night, and reloading a night overwrites its
partition, including any partially written line read earlier. Gold is partitioned by transaction date, and only the
partitions affected by changes in silver are recomputed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from caudal.functions.values import null_to_false, is_positive, sum_or_zero
from caudal.operators.versions import latest_per_key
from caudal.plans.nights import (
    Fingerprints,
    find_changed_nights,
    split_into_batches,
    is_in_nights,
    compute_night_fingerprints,
)
from caudal.plans.restating import DerivedTable
from caudal.plans.views import is_approved, with_customer_columns
from caudal.sources.history import HistoryTable
from caudal.sources.landing import list_landed_files, read_numbered_lines
from caudal.sources.records import parse_lines
from caudal.sources.schemas import CUSTOMERS, LANDED_LINES, TRANSACTION_FIELDS
from caudal.sources.storage import (
    materialize,
    resolve_output_folder,
    read_parquet_or_empty,
    restate_partitions,
)
from caudal.sources.tables import read_table

# Sum amounts as decimals so that daily gold totals don't depend on summation order.
_DECIMAL_TYPE = "decimal(38,12)"
_LINEAGE_FIELDS = {"file_name": "string", "line_id": "bigint", "batch_date": "date"}
_SILVER_FIELDS = {**TRANSACTION_FIELDS, "country_code": "string", **_LINEAGE_FIELDS}
_ID_COLUMN = "transaction_id"


def rejection_reason() -> Column:
    """Return the first silver validation check that a bronze record fails, or null if it passes them all."""
    return (
        when(col("corrupt_record").isNotNull(), "malformed")
        .when(~null_to_false(col("transaction_id") != ""), "missing_id")
        .when(col("transaction_date").isNull(), "missing_date")
        .when(~null_to_false(is_positive("amount")), "bad_amount")
        .when(col("customer_known").isNull(), "unknown_customer")
    )


def current_silver(versions: DataFrame) -> DataFrame:
    """Return the latest valid version of each transaction by ``batch_date``."""
    return latest_per_key(versions, [_ID_COLUMN], ["batch_date"])


def _daily_totals(versions: DataFrame) -> DataFrame:
    grouped = current_silver(versions).groupBy("transaction_date", "country_code")
    totals = grouped.agg(
        count("*").alias("transactions"),
        count_if(is_approved()).alias("approved"),
        sum_or_zero(when(is_approved(), col("amount")).cast(_DECIMAL_TYPE)).alias(
            "approved_amount"
        ),
    )
    return totals.hint("rebalance", "transaction_date")


class MedallionTables:
    """The bronze, quarantine, silver and gold tables of the nightly job, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.bronze_path = f"{folder}/bronze_transactions"
        self.quarantine_path = f"{folder}/quarantined_transactions"
        self.silver = HistoryTable(
            spark,
            f"{folder}/silver_transactions",
            _SILVER_FIELDS,
            _ID_COLUMN,
            "batch_date",
        )
        path = f"{folder}/gold_daily_totals"
        checkpoint_path = f"{folder}/nightly_progress"
        self.gold = DerivedTable(
            self.silver,
            _daily_totals,
            "transaction_date",
            path,
            checkpoint_path,
            compare_first=True,
        )

    def finished_nights(self) -> Fingerprints:
        """Return the nights loaded into all layers, with their fingerprints at load time."""
        return self.gold.log.finished

    def load(
        self, lines: DataFrame, customers: DataFrame, nights: Fingerprints
    ) -> None:
        """Load the given nights into all layers. Reloading a night is idempotent."""
        records = parse_lines(lines.filter(is_in_nights(nights)))
        restate_partitions(records, self.bronze_path, "batch_date", nights)
        bronze = read_parquet_or_empty(
            lines.sparkSession, self.bronze_path, records.schema
        ).filter(is_in_nights(nights))
        enriched = with_customer_columns(
            bronze, customers, "country_code", lit(True).alias("customer_known")
        )
        overflow_reason = when(
            col("amount").try_cast(_DECIMAL_TYPE).isNull(), "oversized_amount"
        )
        validated = materialize(
            enriched.withColumn("reason", coalesce(rejection_reason(), overflow_reason))
        )

        rejected = validated.filter(col("reason").isNotNull()).select(
            *bronze.columns, "reason"
        )
        restate_partitions(rejected, self.quarantine_path, "batch_date", nights)
        valid = latest_per_key(
            validated.filter(col("reason").isNull()),
            [_ID_COLUMN, "batch_date"],
            ["line_id"],
        )
        self.gold.take_in(materialize(valid.select(*_SILVER_FIELDS)), nights, nights)


def nightly_medallion_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    through: date | None = None,
    nights_per_batch: int = 5,
) -> DataFrame:
    """Process new or changed nights, up to ``through``, and return the gold daily totals.

    Lines are read from the source files in ``landing_dir``, or from the landed lines table if it is omitted.
    """
    if landing_dir:
        fingerprints = compute_night_fingerprints(
            list_landed_files(spark, landing_dir), ["file_name", "bytes"]
        )
    else:
        fingerprints = compute_night_fingerprints(
            read_table(spark, data_dir, LANDED_LINES), ["line_id"]
        )

    def read_lines(nights: Fingerprints) -> DataFrame:
        if landing_dir:
            return read_numbered_lines(
                spark, landing_dir, is_in_nights(nights), ["batch_date"]
            )
        return read_table(spark, data_dir, LANDED_LINES)

    tables = MedallionTables(spark, resolve_output_folder(spark, out_dir))
    for nights in split_into_batches(
        find_changed_nights(fingerprints, tables.finished_nights(), through),
        nights_per_batch,
    ):
        tables.load(read_lines(nights), read_table(spark, data_dir, CUSTOMERS), nights)
    return tables.gold.read().withColumn(
        "approved_amount", col("approved_amount").cast("double")
    )
