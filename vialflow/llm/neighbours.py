"""Approximate nearest neighbour search with one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector's residual from its IVF cell centroid is normalised and randomly rotated, then encoded
as sign bits and two scalars. These give an unbiased estimate of its inner product with any query,
and an error bound. A query probes the nearest cells, and exact distances are computed only for
entries that the bound cannot rule out of the current top k.
"""

from dataclasses import dataclass, field
from functools import lru_cache, partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    lit,
    nvl2,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from vialflow.llm.arrays import flatten, to_binary, to_lists, to_matrix
from vialflow.llm.cells import IvfCells, fit_cells, split_by_dimension
from vialflow.llm.vectors import is_finite
from vialflow.storage import Scratch, materialize
from vialflow.workers import Batches, map_batches

# Limits on the distance estimates and element-wise differences a task holds in memory at once.
_MAX_ESTIMATES_PER_CHUNK = 1 << 19
_MAX_DIFFERENCES_PER_CHUNK = 1 << 15

# Fraction of a query's probes that run first to set the distance bound for the remaining ones.
_INITIAL_PROBE_FRACTION = 1 / 8

_CELL_KEY = ["dimension", "cell"]
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a centroid and a random rotation."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, residual norm, and cosine with its sign vector."""
        directions, radius = self._directions(vectors)
        alignment = np.abs(directions).sum(axis=1) / sqrt(len(self.centre))
        return (
            np.packbits(directions > 0, axis=1),
            radius,
            np.where(radius > 0, alignment, 1),
        )

    def estimate(
        self,
        queries: np.ndarray,
        codes: np.ndarray,
        radius: np.ndarray,
        alignment: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate squared distances from each query to each encoded vector, with standard errors."""
        dimension = len(self.centre)
        signs = np.unpackbits(codes, axis=1, count=dimension) * 2.0 - 1
        directions, query_radius = self._directions(queries)
        cosine = directions @ signs.T / (sqrt(dimension) * alignment)
        cosine_error = (
            np.sqrt(np.maximum(1 - alignment**2, 0) / max(dimension - 1, 1)) / alignment
        )
        scale = 2 * np.outer(query_radius, radius)
        return (
            np.add.outer(query_radius**2, radius**2) - scale * cosine,
            scale * cosine_error,
        )

    def _directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rotated = (vectors - self.centre) @ self.rotation
        radius = np.linalg.norm(rotated, axis=1)
        return rotated / np.where(radius > 0, radius, 1)[:, None], radius


@dataclass(frozen=True)
class BitIndex:
    """Index of all valid vectors with their cells and binary codes, created by `build_index`.

    The `estimated` and `measured` accumulators count estimated and exact distances across searches.
    """

    cells: IvfCells
    seed: int
    entries: DataFrame
    estimated: Accumulator = field(repr=False)
    measured: Accumulator = field(repr=False)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 2.5,
        block_values: int = 1 << 20,
    ) -> DataFrame:
        """Find each query's `k` nearest entries of the same dimension, or all if there are fewer.

        `queries` uses the same schema and row filtering as `build_index`. Returns `query_id`,
        `rank` (from 1), `vec_id` and the exact Euclidean distance as `score`; ties go to the
        smaller id. Entries with the query's own id are excluded, and a duplicate id on either side
        counts once, at its minimum distance. If either side is empty, no rows are returned.

        An entry is pruned if its estimate exceeds the distance bound by more than `confidence`
        standard errors. A cell's entries and the queries that probe it are hash-partitioned into
        blocks of about `block_values` components. Each task gets one block of each, so task size
        stays bounded even for hot cells.
        """
        task = partial(
            _search_tile,
            cells=self.cells,
            seed=self.seed,
            k=k,
            confidence=confidence,
            effort=(self.estimated, self.measured),
        )
        with Scratch(queries.sparkSession, "search") as scratch:
            schema = "vec_id bigint, vector array<double>, cells array<bigint>, probes bigint"
            rank_cells = partial(_with_ranked_cells, cells=self.cells)
            routed_queries = scratch.materialize(
                map_batches(
                    _filter_valid_vectors(queries).distinct(), rank_cells, schema
                )
            )
            initial_probes = F.ceil(col("probes") * _INITIAL_PROBE_FRACTION).cast("int")
            first_pass_cols = {
                "cells": F.slice("cells", 1, initial_probes),
                "reach": lit(np.inf),
            }
            first_pass = _probe(
                routed_queries.withColumns(first_pass_cols),
                self.entries,
                task,
                block_values,
            )
            first_pass = scratch.materialize(_rank_top_k(first_pass, k))

            # A query with fewer than k results so far probes all remaining cells.
            kth_distances = first_pass.filter(col("rank") == k).selectExpr(
                "query_id AS vec_id", "score"
            )
            total_probes = nvl2("score", "probes", size("cells"))
            remaining_cells = F.slice(
                "cells", initial_probes + 1, (total_probes - initial_probes).cast("int")
            )
            second_pass_cols = {
                "cells": remaining_cells,
                "reach": coalesce("score", lit(np.inf)),
            }
            routed_queries = routed_queries.join(
                kth_distances, "vec_id", "left"
            ).withColumns(second_pass_cols)
            second_pass = _probe(routed_queries, self.entries, task, block_values)
            return materialize(
                _rank_top_k(first_pass.drop("rank").union(second_pass), k), "neighbours"
            )


def build_index(
    embeddings: DataFrame,
    seed: int = 0,
    recall: float = 0.99,
    sample_values: int = 1 << 22,
) -> BitIndex:
    """Build an index by quantizing each `vec_id`'s `embedding` relative to its cell centroid.

    Cells are fitted on a sample of at most `sample_values` components, and searches probe enough of
    them to reach the target `recall` for the ten nearest. Each dimension gets its own cells.

    Rows are skipped if the id or vector is null, or the vector is zero or has non-finite values.
    Duplicate rows are indexed once, other columns are ignored, and empty input gives an empty index.
    """
    spark = embeddings.sparkSession
    with Scratch(spark, "vectors") as scratch:
        vectors = scratch.materialize(_filter_valid_vectors(embeddings).distinct())
        cells = fit_cells(vectors, recall, sample_values, seed)
        entries = map_batches(
            vectors,
            partial(_encode, cells=cells, seed=seed),
            "vec_id bigint, vector array<double>, dimension int, cell bigint, code binary,"
            " radius double, alignment double",
        )
        accumulators = [spark.sparkContext.accumulator(0) for _ in range(2)]
        return BitIndex(cells, seed, materialize(entries, "bit-index"), *accumulators)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_nonzero = exists("vector", lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite("vector") & is_nonzero)


@lru_cache(maxsize=4)
def _random_rotation(dimension: int, seed: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimension, dimension))
    )[0]


def _encode(batches: Batches, cells: IvfCells, seed: int) -> Batches:
    for batch, vectors in split_by_dimension(batches):
        dimension = vectors.shape[1]
        cell_ids = cells.nearest(vectors)
        quantizer = Quantizer(np.zeros(dimension), _random_rotation(dimension, seed))
        codes, radius, alignment = quantizer.encode(
            vectors - cells.centre(dimension, cell_ids)
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "dimension": batch["vector"].value_lengths(),
                "cell": cell_ids,
                "code": to_binary(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                ),
                "radius": radius,
                "alignment": alignment,
            }
        )


def _with_ranked_cells(batches: Batches, cells: IvfCells) -> Batches:
    for batch, vectors in split_by_dimension(batches):
        n_probes = cells.probes.get(vectors.shape[1], 1)
        chunk_size = ceil(
            _MAX_ESTIMATES_PER_CHUNK / len(cells.centres.get(vectors.shape[1], [None]))
        )
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            chunk = chunk.append_column(
                "cells", to_lists(cells.in_order(vectors[start:][:chunk_size]))
            )
            yield chunk.append_column("probes", pa.repeat(n_probes, len(chunk)))


def _probe(asked: DataFrame, entries: DataFrame, task, block_values: int) -> DataFrame:
    """Run `task` on every pair of query block and entry block within each probed cell."""
    cell_cols = [size("vector").alias("dimension"), explode("cells").alias("cell")]
    probes = asked.select("vec_id", "vector", "reach", *cell_cols)
    n_blocks = F.ceil(F.sum("dimension") / block_values)
    sides = {"query": probes, "entry": entries}
    side_counts = [
        sides[name].groupBy(_CELL_KEY).agg(n_blocks.alias(f"{name}_blocks"))
        for name in sides
    ]
    # Safe to broadcast: there is one row per cell, and the sample size bounds the cell count.
    block_counts = broadcast(side_counts[0].join(side_counts[1], _CELL_KEY))

    def group_by_tile(side: str, other_side: str) -> GroupedData:
        df = sides[side].join(block_counts, _CELL_KEY)
        df = df.withColumn(side, pmod(xxhash64("vec_id"), f"{side}_blocks"))
        other_block_ids = sequence(lit(0), col(f"{other_side}_blocks") - 1)
        df = df.withColumn(other_side, explode(other_block_ids)).drop(
            "query_blocks", "entry_blocks"
        )
        return df.groupBy(*_CELL_KEY, *sides)

    return (
        group_by_tile("query", "entry")
        .cogroup(group_by_tile("entry", "query"))
        .applyInArrow(
            lambda a, b: task(a, b), "query_id bigint, vec_id bigint, score double"
        )
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    min_scores = pairs.agg(F.min("score").alias("score"))
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return min_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(
    asked: pa.Table,
    offered: pa.Table,
    cells: IvfCells,
    seed: int,
    k: int,
    confidence: float,
    effort: tuple[Accumulator, Accumulator],
) -> pa.Table:
    results = [_CANDIDATE_SCHEMA.empty_table()]
    if not len(asked) or not len(offered):
        return results[0]
    ids = offered["vec_id"].to_numpy()
    vectors = to_matrix(offered["vector"].combine_chunks())
    dimension, (estimate_counter, exact_counter) = vectors.shape[1], effort
    centroid = cells.centre(dimension, offered["cell"][0].as_py())
    quantizer = Quantizer(centroid, _random_rotation(dimension, seed))
    codes = flatten(offered["code"].combine_chunks())[0].reshape(len(ids), -1)
    scalars = offered["radius"].to_numpy(), offered["alignment"].to_numpy()
    is_duplicate = np.ones(len(ids), bool)
    is_duplicate[np.unique(ids, return_index=True)[1]] = False

    for batch in filter(
        len, asked.to_batches(max(1, _MAX_ESTIMATES_PER_CHUNK // len(ids)))
    ):
        query_ids = batch["vec_id"].to_numpy()
        queries = to_matrix(batch["vector"])
        estimate, std_error = quantizer.estimate(queries, codes, *scalars)
        estimate_counter.add(estimate.size)
        lower_bound = estimate - confidence * std_error - _rounding_tolerance(estimate)
        lower_bound[query_ids[:, None] == ids] = np.nan
        order = lower_bound.argsort(axis=1)

        # Compute exact distances in lower-bound order. Each chunk tightens the cutoff for the next.
        top_k = np.tile(batch["reach"].to_numpy()[:, None], k)
        candidates = []
        start = 0
        while start < len(ids):
            chunk = order[:, start : 2 * start + k]
            query_idx, chunk_pos = np.nonzero(
                np.take_along_axis(lower_bound, chunk, 1) <= np.square(top_k[:, -1:])
            )
            entry_idx = chunk[query_idx, chunk_pos]
            scores = np.sqrt(_squared_distances(queries, query_idx, vectors, entry_idx))
            exact_counter.add(len(scores))
            chunk_scores = np.full(chunk.shape, np.inf)
            chunk_scores[query_idx, chunk_pos] = np.where(
                is_duplicate[entry_idx], np.inf, scores
            )
            top_k = np.sort(np.hstack([top_k, chunk_scores]), axis=1)[:, :k]
            candidates.append((query_idx, entry_idx, scores))
            start = 2 * start + k if len(query_idx) else len(ids)
        query_idx, entry_idx, scores = map(np.concatenate, zip(*candidates))
        scored_pairs = pa.table(
            [query_ids[query_idx], ids[entry_idx], scores], schema=_CANDIDATE_SCHEMA
        )
        results.append(
            _top_k_per_query(scored_pairs.filter(scores <= top_k[query_idx, -1]), k)
        )
    return pa.concat_tables(results)


def _rounding_tolerance(estimate: np.ndarray) -> np.ndarray:
    """Return a per-query tolerance so that a zero-error estimate does not prune an exact tie."""
    return np.abs(estimate).max(axis=1, keepdims=True) * 1e-12


def _squared_distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    entry_idx: np.ndarray,
) -> np.ndarray:
    squared = np.empty(len(query_idx))
    chunk_size = max(1, _MAX_DIFFERENCES_PER_CHUNK // vectors.shape[1])
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        squared[chunk] = np.square(
            queries[query_idx[chunk]] - vectors[entry_idx[chunk]]
        ).sum(axis=1)
    return squared


def _top_k_per_query(candidates: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest distinct ids for each query."""
    min_scores = candidates.group_by(
        ["query_id", "vec_id"], use_threads=False
    ).aggregate([("score", "min")])
    ranked = min_scores.select(["query_id", "vec_id", "score_min"]).rename_columns(
        _CANDIDATE_SCHEMA.names
    )
    ranked = ranked.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(ranked)) - np.searchsorted(query_ids, query_ids) < k
    )
