"""Shuffle large numbers of small records by batching them into one row per destination bucket.

With one row per word, Spark's row overhead is several times the size of the data. Each task
therefore sorts its records by bucket and packs each bucket into one binary `parcel` value. If
buckets far outnumber a task's records, each parcel holds one record and costs as much as a plain row.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from vialflow.llm.arrays import flatten, to_binary

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class HashPartitioner:
    """Partition a task's records into buckets by their 64-bit hashes."""

    def __init__(self, hashes: np.ndarray, buckets: int):
        bucket_ids = ((hashes >> 32) * buckets >> 32).astype(
            np.min_scalar_type(buckets)
        )
        self.order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[self.order].astype(np.int64)
        self.bounds = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=buckets))
        self.buckets = bucket_ids[self.bounds[:-1]]

    def pack(self, records: np.ndarray) -> pa.Array:
        """Pack the records into one binary value per bucket in `self.buckets`."""
        return pack_records(records.take(self.order), self.bounds)

    def unpack(self, responses: pa.Table, dtype: np.dtype) -> np.ndarray:
        """Restore responses to record order. Each `bucket`'s `parcel` must keep its packed order."""
        by_bucket, _ = unpack_records(responses.sort_by("bucket"), dtype)
        restored = np.empty_like(by_bucket)
        restored[self.order] = by_bucket
        return restored


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary(
        np.ascontiguousarray(records).view(np.uint8), offsets * records.itemsize
    )


def unpack_records(table: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in the `parcel` column as a flat array, with per-row offsets."""
    return flatten(table["parcel"].combine_chunks(), dtype)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes for the keys in order of appearance, and a first-occurrence mask."""
    keys, byte_width = np.ascontiguousarray(keys), keys.itemsize
    if byte_width <= 8:
        codes, _ = pd.factorize(keys.view(f"u{byte_width}"))
    else:
        values = pa.Array.from_buffers(
            pa.binary(byte_width), len(keys), [None, pa.py_buffer(keys)]
        )
        codes = values.dictionary_encode().indices.to_numpy()
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files once its result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
