"""Helpers for embeddings, both as Spark columns and as NumPy matrices within tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit

from caudal.llm.corpus import deduplicate_by_id


def select_labelled_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``label`` and ``embedding``, dropping null ids and keeping the last row per id."""
    vectors = df.select(col("vec_id").cast("long"), "label", "embedding").dropna(
        subset="vec_id"
    )
    return deduplicate_by_id(vectors, "vec_id", ["label", "embedding"])


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm in double precision.

    The result is null for a null vector or component. For a non-finite component it is infinity or NaN, which never
    compares less than a number.
    """
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision; zero rows stay zero."""
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
