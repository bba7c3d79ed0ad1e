"""Quantize embeddings to integer vectors, so distances and inner products are exact and reproducible on any cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    forall,
    lit,
    size,
    sqrt,
    transform,
)


def is_finite(vector_col: str) -> Column:
    """Check that no component is null, infinite or NaN. Returns null for a null vector."""
    return forall(vector_col, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))


def quantize(vector_col: str, scale: int) -> Column:
    """Multiply each component by `scale` in double precision and round down."""
    return transform(vector_col, lambda x: floor(x.cast("double") * scale))


def norm(vector_col: str) -> Column:
    return sqrt(aggregate(vector_col, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def compute_point_stats(points_df: DataFrame) -> tuple[int, int, float]:
    """Return the row count, and the maximum number of dimensions and maximum norm of the `point` column.

    Raises ValueError if the squared distance between two points could overflow a 64-bit integer.
    """
    count, dimensions, max_norm = points_df.agg(
        F.count("*"), F.max(size("point")), F.max(norm("point"))
    ).first()
    if count and (2 * max_norm) ** 2 >= 2**63:
        raise ValueError(
            f"a scaled vector of length {max_norm:.3g} is too long for 64-bit integers; lower the scale"
        )
    return count, dimensions or 0, max_norm or 0.0


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, dtype: type = np.int64
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions), dtype)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. This is the inverse of `as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
