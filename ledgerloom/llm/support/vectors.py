"""Helpers for cleaning embedding columns and converting them to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, exists, forall, when

from ledgerloom.llm.support.arrays import flatten_list_array
from ledgerloom.llm.support.tables import deduplicate_by_id


def select_unique_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one `(id, vector)` row per id, replacing zero or non-finite vectors with null.

    Rows with a null id are dropped. For duplicate ids, the valid vector that sorts first is kept.
    """
    is_float32 = df.select(vector_col).dtypes[0][1] == "array<float>"
    vector = col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_vector = when(is_finite & exists(vector, lambda x: x != 0), vector)
    vectors_df = df.select(
        col(id_col).cast("bigint").alias("id"), valid_vector.alias("vector")
    )
    return deduplicate_by_id(vectors_df, "id", [asc_nulls_last("vector")])


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, zero-padding shorter ones."""
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. Rows must be non-zero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
