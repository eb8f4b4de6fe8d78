"""Validate embedding vectors and convert them to NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.fingerprint import quoted_col


def filter_comparable_vectors(
    df: DataFrame, key_col: str, vector_col: str
) -> tuple[DataFrame, int, int]:
    """Return the valid (key, vector) rows of the most common dimension, that dimension and the row count.

    Vectors are dropped if they are null, empty or all zeros, contain a null or non-finite component, or have a
    different dimension.
    """
    valid_df = filter_valid_vectors(df, key_col, vector_col)
    dimension_counts = valid_df.groupBy(F.size("vector").alias("dimension")).count()
    dimension, count = dimension_counts.orderBy(
        F.desc("count"), F.desc("dimension")
    ).first() or (1, 0)
    return valid_df.filter(F.size("vector") == dimension), dimension, count


def filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Return the (key, vector) rows whose vector is nonzero and has only finite components."""
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    vectors = df.select(
        quoted_col(key_col).alias("key"), quoted_col(vector_col).alias("vector")
    )
    return vectors.filter(
        (max_abs > 0) & (max_abs < math.inf) & ~F.exists("vector", F.isnull)
    )


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Requires at least one list."""
    return pc.list_flatten(lists).to_numpy().astype(dtype).reshape(len(lists), -1)


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm, dividing by the max absolute value first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
