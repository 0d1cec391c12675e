"""Writing results and intermediate tables to durable storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caudal.functions.values import quoted
from caudal.session import is_local
from caudal.sources.files import HadoopFolder
from caudal.sources.tables import empty_dataframe

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="caudal-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. A checkpoint directory is required except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return f"{folder}/caudal"
    if is_local(spark):
        return _create_local_folder()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, or else a new folder path so that the job starts with no existing state."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def resolve_bank_output_folder(
    spark: SparkSession, out_dir: str | None, data_dir: str | None
) -> str:
    """Resolve the output folder for a job whose tables are named like its inputs, raising if it would overwrite them."""
    folder = resolve_output_folder(spark, out_dir)
    if (
        data_dir
        and HadoopFolder(spark, folder).address()
        == HadoopFolder(spark, data_dir).address()
    ):
        raise ValueError(
            f"{folder} holds the input tables; choose another folder for the output"
        )
    return folder


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been written yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not HadoopFolder(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    ).partitionBy(*partition_by).parquet(path)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet table and read it back."""
    _overwrite(rows, path, partition_by, "static")
    return read_parquet_or_empty(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and read the entire table back."""
    _overwrite(rows, path, partition_by, "dynamic")
    return read_parquet_or_empty(rows.sparkSession, path, rows.schema)


def restate_partitions(
    rows: DataFrame, path: str, partition: str, values: Collection
) -> None:
    """Overwrite the partitions listed in ``values`` with ``rows``, truncating any that receive no rows.

    The rows are computed once. Every write generates new file names, so a partition with unchanged files got no rows.
    """
    fs = HadoopFolder(rows.sparkSession, path)
    partition_dirs = {unquote(name.partition("=")[2]): name for name in fs.names()}
    files_before = {
        partition_dirs[value]: fs.names(partition_dirs[value])
        for value in partition_dirs.keys() & map(str, values)
    }
    _overwrite(rows, path, [partition], "dynamic")
    for folder, part_files in files_before.items():
        if fs.names(folder) == part_files:
            _overwrite(
                empty_dataframe(rows.sparkSession, rows.drop(partition).schema),
                f"{path}/{folder}",
                [],
                "static",
            )


@cache
def _create_scratch_folder(spark: SparkSession, shared: str) -> str:
    return HadoopFolder(spark, shared).make_temporary_folder()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, cleaned up when the application or enclosing ``passing_scratch`` exits."""
    return f"{_scoped_scratch_folder.get() or _create_scratch_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that the current thread created within this context."""
    with HadoopFolder(spark, get_shared_folder(spark)).passing_folder() as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute the rows once into a scratch table in the shared folder, by default kept until the application exits.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the actual
    size instead of an estimate, so that a later join broadcasts the table only when it is small enough.
    """
    return replace_table(rows, new_scratch_path(rows.sparkSession), partition_by)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each query's shuffle files when it finishes instead of at garbage collection."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize the rows as a bucketed table, so that a join on ``key`` doesn't shuffle them.

    The write doesn't shuffle either, so each task should hold few keys: it writes one file per bucket it touches.
    """
    spark = rows.sparkSession
    name = f"scratch_{uuid.uuid4().hex}"
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        name, "parquet", path=HadoopFolder(spark, new_scratch_path(spark)).address()
    )
    bucketed_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df
