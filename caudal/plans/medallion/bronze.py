"""Bronze layer: parse every landed line into a typed record with lineage columns, including malformed lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caudal.sources.landing import write_landing_files, read_landed_lines
from caudal.sources.records import CSV, FIELDS, JSON_LINES, has_format, parse_lines
from caudal.sources.schemas import LANDED_LINES
from caudal.sources.storage import resolve_output_folder, replace_partitions
from caudal.sources.tables import read_table


def load_bronze(lines: DataFrame, path: str) -> DataFrame:
    """Parse complete nightly batches of lines into the bronze table at ``path`` and return that table.

    The load is idempotent: it overwrites the ``batch_date`` partitions present in the input and leaves the
    other partitions unchanged.
    """
    return replace_partitions(parse_lines(lines), path, ["batch_date"])


def _ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    suffix: str,
    night: date | None,
    landing_dir: str | None,
) -> DataFrame:
    folder = resolve_output_folder(spark, out_dir)
    line_filter = (
        has_format(suffix)
        if night is None
        else has_format(suffix) & (col("batch_date") == night)
    )
    if landing_dir is None:
        landing_dir = f"{folder}/landing"
        write_landing_files(
            read_table(spark, data_dir, LANDED_LINES).filter(line_filter), landing_dir
        )
    bronze = load_bronze(
        read_landed_lines(spark, landing_dir).filter(line_filter),
        f"{folder}/bronze_{suffix.lstrip('.')}",
    )
    return bronze.select(
        "file_name", "batch_date", *FIELDS, "extra_keys", "corrupt_record"
    )


def bronze_ingest_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    night: date | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest the CSV files for one night or all nights into a typed bronze table, retaining malformed lines.

    Files are read from ``landing_dir``. If it is omitted, they are first generated from the landed lines table.
    """
    return _ingest(spark, data_dir, out_dir, CSV, night, landing_dir).drop("extra_keys")


def bronze_ingest_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    night: date | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest JSON Lines files into a typed bronze table, retaining malformed lines and recording unexpected keys.

    Files are read from ``landing_dir``. If it is omitted, they are first generated from the landed lines table.
    """
    return _ingest(spark, data_dir, out_dir, JSON_LINES, night, landing_dir)
