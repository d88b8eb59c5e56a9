"""Embedding validation for vector search, and conversion between Arrow and NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldaisle.operators.relational import aggregate

# Spark orders NaN above infinity, so a single comparison excludes both.
_IS_VALID_VECTOR = "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"


def dimensions(vectors: DataFrame) -> list[int]:
    """Return the distinct dimensions of the valid vectors, or ``[0]`` if none. Each is a separate vector space."""
    lengths = vectors.where(_IS_VALID_VECTOR).selectExpr("size(embedding)").distinct()
    return sorted(length for (length,) in lengths.collect()) or [0]


def filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the smallest valid ``embedding``, then filter to the given dimension.

    Null ids are dropped, as are vectors that are null, all zero or contain a null or non-finite component.
    """
    deduplicated = aggregate(
        vectors.where(_IS_VALID_VECTOR),
        ["CAST(vec_id AS bigint) AS vec_id"],
        "min(embedding) AS embedding",
    )
    return deduplicated.where(f"size(embedding) = {dimension}")


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        combined.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(lists), -1)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
