"""Corpus table schemas, and helpers to join and deduplicate document tables while preserving their other columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from caudal.operators.versions import top_n_per_key
from caudal.sources.storage import materialize
from caudal.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def null_safe_join(
    left: DataFrame, key: Column, right: DataFrame, how: str
) -> DataFrame:
    """Join ``left`` to ``right``, matching ``key`` to the first column of ``right`` with null-safe equality.

    Spark broadcasts ``right`` only if it is small enough, and otherwise splits skewed keys across tasks.
    """
    key_col = unique_column_name(left, "join_key")
    renamed = right.toDF(key_col, *right.columns[1:])
    return left.join(renamed, key.eqNullSafe(col(key_col)), how).drop(key_col)


def deduplicate_by_id(
    docs: DataFrame, key: str = "doc_id", order_by: Sequence[str] = ("text",)
) -> DataFrame:
    """Keep one row per id: the one that sorts last by ``order_by``. Rows with a null id are all kept.

    Only the ids are shuffled to detect duplicates, so a table without any is returned unchanged.
    """
    ids = col(key)
    counts = docs.filter(ids.isNotNull()).groupBy(ids).count()
    duplicate_ids = materialize(counts.filter(col("count") > 1).select(ids))
    if duplicate_ids.isEmpty():
        return docs
    rank_col = unique_column_name(docs, "place")
    deduplicated = top_n_per_key(
        null_safe_join(docs, ids, duplicate_ids, "left_semi"),
        [key],
        list(map(desc, order_by)),
        1,
        rank_col,
    )
    return null_safe_join(docs, ids, duplicate_ids, "left_anti").union(
        deduplicated.drop(rank_col)
    )
