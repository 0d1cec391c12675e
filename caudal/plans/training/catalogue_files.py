"""Incremental ingestion of training catalogues into a steps table. Each file is one single- or multiline JSON document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    explode,
    posexplode_outer,
    try_validate_utf8,
    when,
    zeroifnull,
)

from caudal.functions.parsing import is_valid_json
from caudal.operators.combine import lookup
from caudal.operators.versions import latest_per_key
from caudal.plans.training.tracks import size_or_zero, parse_tracks
from caudal.sources.folders import read_binary_files
from caudal.sources.storage import (
    materialize,
    resolve_output_folder,
    read_parquet_or_empty,
    replace_table,
)

LOADED = "loaded"
NO_TRACKS = "no_tracks"
BROKEN = "broken"

_FILE_FINGERPRINT_COLUMNS = ["file_name", "bytes", "modified"]
_FILES_SCHEMA = (
    "file_name string, bytes bigint, modified bigint, outcome string, load_no int"
)
_STEPS_SCHEMA = """
    file_name string, outcome string, track_position int, track_id string, step_position int, step_id string,
    step_number bigint, step_title string, prompt string, expected_output string, tip_count int, load_no int
"""


def catalogue_steps(files: DataFrame) -> DataFrame:
    """Flatten each file's ``content`` into one row per step, with the parse ``outcome`` and 1-based positions.

    A file is marked ``BROKEN`` unless its entire content is valid UTF-8 and JSON. Files without tracks and tracks
    without steps each keep one row, so nothing is silently dropped.
    """
    lineage_cols = files.drop("content").columns
    body, tracks = col("body"), col("listed")
    outcome = (
        when(array_size(tracks) > 0, LOADED)
        .when(is_valid_json(body), NO_TRACKS)
        .otherwise(BROKEN)
    )
    return (
        files.withColumn("body", try_validate_utf8(col("content").cast("string")))
        .select(
            *lineage_cols, "body", explode(array(parse_tracks(body))).alias("listed")
        )
        .withColumn("outcome", outcome)
        .select(
            *lineage_cols,
            "outcome",
            posexplode_outer(tracks).alias("track_index", "track"),
        )
        .select("*", posexplode_outer("track.steps").alias("step_index", "step"))
        .select(
            *lineage_cols,
            "outcome",
            (col("track_index") + 1).alias("track_position"),
            col("track.id").alias("track_id"),
            (col("step_index") + 1).alias("step_position"),
            col("step.id").alias("step_id"),
            col("step.stepNumber").alias("step_number"),
            col("step.title").alias("step_title"),
            col("step.prompt").alias("prompt"),
            col("step.expectedOutput").alias("expected_output"),
            when(col("step_index").isNotNull(), size_or_zero("step.tips")).alias(
                "tip_count"
            ),
        )
    )


class CatalogueTable:
    """A table of catalogue steps partitioned by load, plus a report that records the files in each load.

    The report is written last, so files from an interrupted load are reprocessed on the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._steps = f"{folder}/catalogue_steps"
        self._report = f"{folder}/catalogue_files"

    def files(self) -> DataFrame:
        """Return the latest record for each loaded file: size, modification time, ``outcome`` and load number."""
        return latest_per_key(
            read_parquet_or_empty(self._spark, self._report, _FILES_SCHEMA),
            ["file_name"],
            ["load_no"],
        )

    def load(self, documents: str) -> None:
        """Ingest files in ``documents`` that are new or changed in size or modification time. Older files are not read."""
        loaded_files = self.files()
        source_files = read_binary_files(self._spark, documents).select(
            *_FILE_FINGERPRINT_COLUMNS
        )
        pending_files = materialize(
            lookup(
                source_files,
                loaded_files,
                _FILE_FINGERPRINT_COLUMNS,
                "left_anti",
                nulls_match=True,
            )
        )
        pending_count, min_modified = pending_files.agg(
            count("*"), F.min("modified")
        ).first()
        if pending_count:
            load_no = loaded_files.agg(zeroifnull(F.max("load_no") + 1)).first()[0]
            steps = catalogue_steps(
                read_binary_files(self._spark, documents, min_modified)
            )
            new_steps = lookup(
                steps, pending_files.select("file_name"), ["file_name"], "left_semi"
            )
            written_steps = replace_table(new_steps, f"{self._steps}/load_no={load_no}")
            replace_table(
                written_steps.select(*_FILE_FINGERPRINT_COLUMNS, "outcome").distinct(),
                f"{self._report}/load_no={load_no}",
            )

    def read(self) -> DataFrame:
        """Return the rows from the latest load of each file."""
        steps = read_parquet_or_empty(self._spark, self._steps, _STEPS_SCHEMA)
        return lookup(steps, self.files(), ["file_name", "load_no"], "left_semi").drop(
            "load_no"
        )


def track_files_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of JSON training catalogues into a steps table and flag malformed files.

    ``data_dir`` is the catalogue folder. Ingestion is idempotent, and a changed file replaces its previous rows.
    """
    table = CatalogueTable(spark, resolve_output_folder(spark, out_dir))
    table.load(data_dir)
    return table.read()
