"""Multi-index Hamming join of signatures (Norouzi, Punjani and Fleet, 2012).

A signature is an array of 64-bit chunks, each holding eight one-byte symbols. The distance between
two signatures is the number of symbols in which they differ. If it is at most
`guaranteed_distance`, then by the pigeonhole principle some chunk has at most `chunk_radius`
mismatches. Each chunk is therefore indexed once for every way to mask `chunk_radius` of its
symbols, which guarantees that such a pair shares a bucket.
"""

from functools import partial
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, posexplode, xxhash64

from vialflow.llm.arrays import to_matrix
from vialflow.llm.linking import find_block_roots, find_spanning_edges
from vialflow.operators.joins import bloom_semi_join
from vialflow.operators.skew import find_skewed_keys, salted_join
from vialflow.storage import Scratch

CHUNK_SYMBOLS = 8

_SIGNATURES_PER_TASK = 15_000


def guaranteed_distance(num_chunks: int, chunk_radius: int) -> int:
    return num_chunks * (chunk_radius + 1) - 1


def find_hamming_edges(
    signatures: DataFrame,
    chunk_radius: int,
    most_distance: int,
    rows_per_block: int,
    scratch: Scratch,
    joins_crowds: bool = False,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect each `node` to the nodes with a similar `signature`.

    Two nodes are linked if they share a bucket and their Hamming distance is at most
    `most_distance`. Pairs within `guaranteed_distance` always share a bucket. Each bucket is
    processed in blocks of about `rows_per_block` rows and yields roughly one edge per member rather
    than one per pair.

    A hot bucket whose members are mostly dissimilar takes quadratic time. Set `joins_crowds` to
    connect all its members without comparing them, which suits callers that verify every edge.
    """
    index_entries = _assign_buckets(signatures, chunk_radius)
    buckets = scratch.materialize(
        index_entries.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    colliding_entries = salted_join(
        bloom_semi_join(index_entries, ["group"], buckets),
        buckets.withColumn("blocks", F.ceil(col("size") / rows_per_block)),
        ["group"],
        spread_by=["node"],
        large=find_skewed_keys(buckets, ["group"], counted_in="size"),
    )
    members = colliding_entries.join(signatures.select("node", "signature"), "node")
    find_roots = partial(_find_component_roots, most_distance=most_distance)
    return find_spanning_edges(
        members, find_roots, scratch, _connect_hot_buckets if joins_crowds else None
    )


def _connect_hot_buckets(crowds: DataFrame) -> DataFrame:
    return crowds.filter("node <> first_stray").selectExpr(
        "first_stray AS a", "node AS b"
    )


def _assign_buckets(signatures: DataFrame, chunk_radius: int) -> DataFrame:
    """Return one row per `node` and bucket it belongs to, with the bucket key in `group`."""
    masks = [
        _symbol_mask(positions)
        for positions in combinations(range(CHUNK_SYMBOLS), chunk_radius)
    ]
    bucket_key = xxhash64("place", "mask", col("chunk").bitwiseAND(col("mask")))
    # Size partitions by row count: each small signature explodes into many index entries, so file
    # size underestimates the work.
    num_partitions = ceil(signatures.count() / _SIGNATURES_PER_TASK)
    return (
        signatures.select("node", "signature")
        .repartition(max(num_partitions, 1))
        .select("node", posexplode("signature").alias("place", "chunk"))
        .withColumn("mask", explode(lit(masks).cast("array<bigint>")))
        .select("node", bucket_key.alias("group"))
    )


def _symbol_mask(places: tuple[int, ...]) -> int:
    mask_bytes = bytes(
        0x00 if position in places else 0xFF for position in range(CHUNK_SYMBOLS)
    )
    return int.from_bytes(mask_bytes, "little", signed=True)


def _find_component_roots(
    rows: pa.RecordBatch, block: np.ndarray, most_distance: int
) -> np.ndarray:
    symbols = to_matrix(rows["signature"]).view(np.uint8)

    def is_within_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mismatches = (symbols[a] != symbols[b]).view(np.uint64)
        return np.bitwise_count(mismatches).sum(axis=1) <= most_distance

    return find_block_roots(block, is_within_distance)
