"""Inverted file (IVF) cells, which limit a vector search to the clusters nearest its query.

Centroids are fitted with k-means on a bounded sample. The number of cells to probe depends on how
clustered the vectors are, so it is calibrated empirically: sampled vectors held out from the fit
serve as trial queries for an exact search over all rows, which shows the cells that contain their
true nearest neighbours.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, col, lit, percentile, row_number, size, xxhash64

from vialflow.llm.arrays import to_matrix
from vialflow.workers import Batches, map_batches

_SAMPLES_PER_CELL = 20
_KMEANS_ITERATIONS = 10
_TRIALS, _TRIAL_NEIGHBOURS = 200, 10

# Limits the number of distances held in memory at once.
_MAX_DISTANCES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class IvfCells:
    """Cell centroids (`centres`) and the number of cells to search (`probes`), by vector dimension.

    A dimension with too few vectors to need clustering has a single cell.
    """

    centres: Mapping[int, np.ndarray]
    probes: Mapping[int, int]

    def centre(self, dimension: int, cell_id: int) -> np.ndarray:
        return (
            self.centres[dimension][cell_id]
            if dimension in self.centres
            else np.zeros(dimension)
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        return _nearest_centroids(vectors, self._centres_for(vectors))

    def in_order(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cell ids for each vector, sorted by ascending centroid distance."""
        return _shifted_squared_distances(vectors, self._centres_for(vectors)).argsort(
            axis=1, kind="stable"
        )

    def _centres_for(self, vectors: np.ndarray) -> np.ndarray:
        return self.centres.get(vectors.shape[1], np.zeros((1, vectors.shape[1])))


def fit_cells(
    vectors_df: DataFrame, recall: float, max_sample_values: int, seed: int
) -> IvfCells:
    """Fit IVF cells to materialized `vec_id` and `vector` rows, calibrating probes to `recall`.

    The number of cells is about the square root of the row count, capped at one per twenty sampled
    vectors. The sample contains at most `max_sample_values` vector components.
    """
    counts_by_dimension = dict(vectors_df.groupBy(size("vector")).count().collect())
    shuffled_df = vectors_df.orderBy(xxhash64(lit(seed), "vec_id", "vector"))
    sample = shuffled_df.limit(
        max(1, max_sample_values // max(counts_by_dimension, default=1))
    ).toArrow()
    centroids, trials = {}, {}
    for batch, matrix in split_by_dimension(sample.combine_chunks().to_batches()):
        dimension = matrix.shape[1]
        num_cells = min(
            isqrt(counts_by_dimension[dimension]),
            (len(matrix) - _TRIALS) // _SAMPLES_PER_CELL,
        )
        centroids[dimension] = matrix.mean(axis=0, keepdims=True)
        if num_cells > 1:
            centroids[dimension] = _k_means(matrix[_TRIALS:], num_cells)
            trials[dimension] = batch["vec_id"].to_numpy()[:_TRIALS], matrix[:_TRIALS]
    return IvfCells(
        centroids,
        _estimate_probe_counts(vectors_df, IvfCells(centroids, {}), trials, recall),
    )


def split_by_dimension(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches by `vector` dimension, yielding each sub-batch with its vectors as a matrix."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            sub_batch = batch.filter(dimensions == dimension)
            yield sub_batch, to_matrix(sub_batch["vector"])


def _k_means(sample: np.ndarray, cells: int) -> np.ndarray:
    centroids = sample[:cells]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels = np.unique(
            _nearest_centroids(sample, centroids), return_inverse=True
        )
        cluster_sizes = np.bincount(labels)
        centroids = np.stack(
            [np.bincount(labels, column) / cluster_sizes for column in sample.T], axis=1
        )
    return centroids


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_DISTANCES_PER_CHUNK + 1
    )
    return np.concatenate(
        [
            _shifted_squared_distances(chunk, centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _shifted_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return pairwise squared Euclidean distances, minus each query's squared norm."""
    return np.square(candidates).sum(axis=1) - 2 * queries @ candidates.T


def _estimate_probe_counts(
    vectors_df: DataFrame, cells: IvfCells, trials: dict, recall: float
) -> dict[int, int]:
    if not trials:
        return {}
    find_neighbours = partial(_find_trial_neighbours, cells=cells, trials=trials)
    candidates_df = map_batches(
        vectors_df,
        find_neighbours,
        "dimension long, trial long, distance double, probe long",
    )
    distance_window = Window.partitionBy("dimension", "trial").orderBy(
        "distance", "probe"
    )
    rank = row_number().over(distance_window)
    neighbours_df = candidates_df.withColumn("rank", rank).filter(
        col("rank") <= _TRIAL_NEIGHBOURS
    )
    return dict(
        neighbours_df.groupBy("dimension")
        .agg(ceil(percentile("probe", recall)))
        .collect()
    )


def _find_trial_neighbours(batches: Batches, cells: IvfCells, trials: dict) -> Batches:
    """Yield each trial query's nearest neighbours per batch, with their cells' `probe` ranks."""
    probe_ranks = {
        dim: cells.in_order(matrix).argsort(axis=1) + 1
        for dim, (_, matrix) in trials.items()
    }
    for batch, vectors in split_by_dimension(batches):
        if (dimension := vectors.shape[1]) in trials:
            query_ids, queries = trials[dimension]
            distances = _shifted_squared_distances(queries, vectors)
            distances[query_ids[:, None] == batch["vec_id"].to_numpy()] = np.inf
            k = min(_TRIAL_NEIGHBOURS, len(vectors))
            row_indices = distances.argpartition(k - 1, axis=1)[:, :k].ravel()
            trial_indices = np.repeat(np.arange(len(query_ids)), k)
            yield pa.record_batch(
                {
                    "dimension": np.full(len(trial_indices), dimension),
                    "trial": trial_indices,
                    "distance": distances[trial_indices, row_indices],
                    "probe": probe_ranks[dimension][
                        trial_indices, cells.nearest(vectors[row_indices])
                    ],
                }
            )
