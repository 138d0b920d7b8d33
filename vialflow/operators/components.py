"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from vialflow.operators.skew import salted_lookup_join
from vialflow.storage import Scratch, materialize
from vialflow.workers import map_batches

# Must be odd, so that multiplying by its powers permutes the 64-bit integers without collisions.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def connected_components(edges: DataFrame, chunk_edges: int = 500_000) -> DataFrame:
    """Label each `node` of the edge list (`a`, `b`) with a `component`, its representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each step merges every node into
    a nearby one chosen by random rank. That shrinks the graph by a constant factor, so even a long
    path takes a logarithmic number of steps. To reduce this further, a task runs union-find on each
    chunk of `chunk_edges` edges. Intermediate steps stay in shared storage until the result is
    materialized, and joins are salted against skew from high-degree nodes or giant components.
    """
    with Scratch(edges.sparkSession, "contraction") as scratch:
        mappings = []
        while True:
            undirected = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            edges = scratch.materialize(undirected.distinct())
            num_chunks = max(1, ceil(edges.count() / chunk_edges))
            merge_fn = partial(
                _merge_partition, step=len(mappings), chunk_edges=chunk_edges
            )
            local_labels = map_batches(
                edges.coalesce(num_chunks),
                merge_fn,
                "node bigint, component bigint, rank bigint",
            )
            if num_chunks == 1:
                break
            labels = local_labels.groupBy("node").agg(
                min_by("component", "rank").alias("component")
            )
            mappings.append(scratch.materialize(labels))
            edges = _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
            ).filter("a <> b")

        components = local_labels.drop("rank")
        for mapping in reversed(mappings):
            components = _relabel_nodes(mapping, "component", components)
        return materialize(components, "components")


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of `a[i]` and `b[i]`. `root` maps each element to the minimum of its set."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component in `mapping`, if it has one."""
    lookup_cols = {"_merged": "component"}
    joined = salted_lookup_join(
        df, column, mapping, lookup_cols, key="node", spread_by=df.columns
    )
    return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")


def _merge_partition(
    batches: Iterator[pa.RecordBatch], step: int, chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += len(batch)
        if edge_count >= chunk_edges:
            yield _merge_chunk(chunk, step)
            chunk, edge_count = [], 0
    if edge_count:
        yield _merge_chunk(chunk, step)


def _merge_chunk(batches: list[pa.RecordBatch], step: int) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in "ab" for batch in batches]
    )
    hashes = endpoints.view(np.uint64) * np.uint64(
        pow(_HASH_MULTIPLIER, step + 1, 2**64)
    )
    ranks, first_indices, node_indices = np.unique(
        hashes.view(np.int64), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    root = union_sets(np.arange(len(nodes)), *np.split(node_indices, 2))
    return pa.record_batch(
        {"node": nodes, "component": nodes[root], "rank": ranks[root]}
    )
