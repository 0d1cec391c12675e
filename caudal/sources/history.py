"""Persistent catalog tables that store the full version history of each key."""

from collections.abc import Collection, Mapping
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, lit, pmod, rtrim, xxhash64

from caudal.functions.values import any_of
from caudal.operators.bounded import collect_distinct_values
from caudal.session import SHUFFLE_PARTITIONS
from caudal.sources.catalog import location_clause
from caudal.sources.files import HadoopFolder
from caudal.sources.schemas import to_ddl
from caudal.sources.tables import empty_dataframe

MAX_KEY_RANGES = 32


def _key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate that covers every key in ``df`` and can be pushed down to Parquet min/max statistics.

    Most IDs are a prefix plus an increasing number, so one range per prefix skips loads that predate all the keys.
    """
    prefix_bucket = pmod(xxhash64(rtrim(key, lit("0123456789"))), lit(MAX_KEY_RANGES))
    ranges_df = (
        df.dropna(subset=key)
        .groupBy(prefix_bucket)
        .agg(array(F.min(key), F.max(key)).alias("range"))
    )
    return any_of(
        [
            lit(False),
            *(
                col(key).between(*bounds)
                for bounds in collect_distinct_values(ranges_df, "range")
            ),
        ]
    )


class HistoryTable:
    """A Spark table partitioned by ``load_column`` and bucketed by the non-null string column ``key``.

    Rerunning a load overwrites its partition. Bucketing lets joins and windows on the key avoid shuffling the table.
    The bucket count is the shuffle partition count of the session that created the table. It is stored in the folder
    name, so that a session whose catalog doesn't have the table yet registers it with the same count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: str,
        load_column: str,
    ):
        self.spark = spark
        self.key = key
        self.load = load_column
        fs = HadoopFolder(spark, path)
        folder = next(iter(fs.names()), f"buckets={spark.conf.get(SHUFFLE_PARTITIONS)}")
        location = f"{fs.address()}/{folder}"
        self._buckets = int(folder.removeprefix("buckets="))
        self.name = (
            f"{path.rpartition('/')[2]}_{sha256(location.encode()).hexdigest()[:12]}"
        )
        if not spark.catalog.tableExists(self.name):
            spark.sql(
                f"CREATE TABLE {self.name} ({to_ddl(columns)}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({load_column}) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._buckets} BUCKETS "
                + location_clause(location)
            )
            if fs.names(folder):
                spark.catalog.recoverPartitions(self.name)
        spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Return all versions of all rows."""
        return self.spark.table(self.name)

    def brought_by(self, loads: Collection) -> DataFrame:
        """Return the rows written by the given loads."""
        return self.read().filter(col(self.load).cast("string").isin(*map(str, loads)))

    def versions_of(self, df: DataFrame) -> DataFrame:
        """Return all versions of the keys in ``df``. Only those keys are shuffled."""
        keys_df = df.select(self.key).distinct().repartition(self._buckets, self.key)
        return (
            self.read()
            .filter(_key_range_filter(df, self.key))
            .join(keys_df, self.key, "left_semi")
        )

    def versions_of_keys_with(self, condition: Column) -> DataFrame:
        """Return all versions of the keys with at least one version matching ``condition``, without a self-join."""
        candidates_df = self.read().filter(
            _key_range_filter(self.read().filter(condition), self.key)
        )
        has_match = bool_or(condition).over(Window.partitionBy(self.key))
        return (
            candidates_df.withColumn("_wanted", has_match)
            .filter(col("_wanted"))
            .drop("_wanted")
        )

    def replace(self, df: DataFrame, loads: Collection) -> None:
        """Overwrite the partitions of ``loads`` with ``df``, which must have at most one row per key and load."""
        empty_df = empty_dataframe(self.spark, self.read().drop(self.load).schema)
        for load in collect_distinct_values(self.brought_by(loads), self.load):
            truncate_sql = f"INSERT OVERWRITE {self.name} PARTITION ({self.load} = '{load}') TABLE {{nothing}}"
            self.spark.sql(truncate_sql, nothing=empty_df)
        df.to(self.read().schema).repartition(self._buckets, self.key).write.insertInto(
            self.name, overwrite=True
        )
