"""Publishing tables in the session's catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caudal.functions.values import quoted
from caudal.sources.files import HadoopFolder
from caudal.sources.tables import table_path


def location_clause(uri: str) -> str:
    """Build the SQL ``LOCATION`` clause for a schema, table or partition from a fully qualified URI."""
    escaped = uri.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


class Schema:
    """A catalog schema, created if it does not exist, whose published tables are stored under ``folder``.

    ``name`` may be qualified, as in ``lake.gold``. The tables have explicit locations, so files left by an
    interrupted run or an earlier session never block a rerun, and ``folder`` can be used as the data folder
    of any other job.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self._spark = spark
        self._parts = name.split(".")
        # Qualify the path, since the catalog would resolve a relative one against its warehouse directory.
        self._folder = HadoopFolder(spark, folder).address()
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(*self._parts)} {location_clause(self._folder)}"
        )

    def use(self) -> None:
        """Make this the session's current schema."""
        self._spark.sql(f"USE {quoted(*self._parts)}")

    def publish(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire table and read it back through the catalog."""
        name = quoted(*self._parts, table)
        writer = df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.saveAsTable(
            name,
            format="parquet",
            mode="overwrite",
            path=table_path(self._folder, table),
        )
        return self._spark.table(name)
