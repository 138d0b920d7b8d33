"""Helpers for quantizing embeddings to integer vectors, so that sums and comparisons are exact."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, floor, forall, size, transform

from vialflow.functions.numbers import or_zero


def is_finite(embedding_col: str = "embedding") -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component."""
    # Spark orders NaN above infinity.
    return forall(embedding_col, lambda value: F.abs(value) < float("inf"))


def quantize(scale: int, embedding_col: str = "embedding") -> Column:
    """Multiply each component by `scale` and round down."""
    return transform(embedding_col, lambda value: floor(value.cast("double") * scale))


def compute_vector_stats(vectors: DataFrame) -> tuple[int, int, int]:
    """Return the row count, maximum `vector` length and maximum absolute component value."""
    aggs = [
        F.max(size("vector")),
        F.min(array_min("vector")),
        F.max(array_max("vector")),
    ]
    count, max_length, min_value, max_value = vectors.agg(
        F.count("*"), *map(or_zero, aggs)
    ).first()
    return count, max_length, max(-min_value, max_value)


def to_padded_matrix(vectors: pa.Array, width: int, dtype: np.dtype) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width`."""
    matrix = np.zeros((len(vectors), width), dtype)
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix
