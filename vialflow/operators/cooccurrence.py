"""Item co-occurrence counts across baskets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_cooccurrences(
    baskets_df: DataFrame, items_col: str, chunk_size: int = 2_000_000
) -> DataFrame:
    """Count the `baskets` containing each item pair `a` <= `b`, omitting pairs that never occur.

    `items_col` is a sorted array of distinct 64-bit integers. Rows where `a` equals `b` hold
    single-item counts, and the row where both are null holds the total number of baskets.

    Baskets are never exploded into pairs. Each task multiplies its chunk of the sparse
    basket-by-item matrix with itself, one item at a time, and only the partial counts are shuffled.
    """
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "baskets": pa.int64()})

    def count_chunk(chunk: list[pa.ListArray]) -> Iterator[pa.RecordBatch]:
        baskets = pa.concat_arrays(chunk)
        yield pa.record_batch([[None], [None], [len(baskets)]], schema=schema)
        ids, codes = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
        sizes = baskets.value_lengths().to_numpy()
        basket_end = np.repeat(np.cumsum(sizes), sizes)
        positions = np.split(
            np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
        )
        for item, starts in zip(ids, positions[:-1], strict=True):
            # For each basket containing the item, gather the suffix that starts at that item.
            lengths = basket_end[starts] - starts
            offsets = np.repeat(basket_end[starts] - lengths.cumsum(), lengths)
            counts = np.bincount(codes[offsets + np.arange(len(offsets))])
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                [np.full(len(nonzero), item), ids[nonzero], counts[nonzero]],
                schema=schema,
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            chunk.append(batch[items_col])
            size += len(batch) + len(batch[items_col].flatten())
            if size >= chunk_size:
                yield from count_chunk(chunk)
                chunk, size = [], 0
        if size:
            yield from count_chunk(chunk)

    return (
        baskets_df.select(items_col)
        .mapInArrow(count_partition, "a bigint, b bigint, baskets bigint")
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )
