"""Convert between Arrow columns and flat NumPy arrays within a task, in bounded-size slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from vialflow.workers import Batches, release_memory, ship_package

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20


def flatten(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's data as one flat array, along with the value offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def to_binary(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a flat array and offsets. This is the inverse of `flatten`."""
    byte_offsets = pa.array(offsets * flat_values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(flat_values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    is_non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(is_non_empty), np.result_type(values, np.int64))
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=sums.dtype
    )
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate `count` pseudorandom odd 64-bit integers, determined only by `seed`."""
    return (
        splitmix64(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | 1
    )


def slice_text_batches(batches: Batches) -> Batches:
    """Split batches into slices of about `SLICE_BYTES` of `text`, never splitting a value."""
    for batch in batches:
        for row_slice in _iter_slices(batch["text"]):
            yield batch[row_slice]


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to texts in slices of about `SLICE_BYTES`."""
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _iter_slices(texts)]
        )
        release_memory()
        return results

    return arrow_udf(apply_in_slices, return_type)


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    _, offsets = flatten(texts)
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)), len(texts)
        )
        yield slice(start, end)
        start = end
