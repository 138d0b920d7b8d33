"""Test the one-bit quantized index against brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from vialflow.llm.neighbours import Quantizer, build_index
from vialflow.llm.queries import nearest_neighbours, read_table


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    )


def brute_force_knn(rows, query_ids, k=10):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids == query_id][0], axis=1)
        ranked = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id]
        for rank, i in enumerate(ranked[:k], start=1):
            yield query_id, rank, int(ids[i]), float(distances[i])


def test_distance_estimates_are_unbiased_with_calibrated_errors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(3, 1, (2000, 100))
    queries = rng.normal(3, 1, (20, 100))
    quantizer = Quantizer(
        np.full(100, 3.0), np.linalg.qr(rng.normal(size=(100, 100)))[0]
    )
    codes, *scalars = quantizer.encode(vectors)
    assert codes.shape == (2000, 13) and codes.dtype == np.uint8
    estimates, std_errors = quantizer.estimate(queries, codes, *scalars)
    z_scores = (
        estimates - np.square(queries[:, None] - vectors).sum(axis=2)
    ) / std_errors
    assert z_scores.mean() == pytest.approx(0, abs=0.03)
    assert z_scores.std() == pytest.approx(1, abs=0.05)


def test_multi_block_search_on_skewed_data_is_exact_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(12, 30))[rng.integers(12, size=600)] + rng.normal(
        0, 0.3, (600, 30)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings(spark, rows)
    result = build_index(df).search(
        df.filter("vec_id % 5 = 0"), 10, 4.0, block_values=3000
    )
    assert_same_rows(collect_rows(result), brute_force_knn(rows, range(0, 600, 5)))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 1.0]), (2, [2.0, 2.0]), (3, [3.0, 3.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 2.0]),
    ]
    df = make_embeddings(spark, rows)
    assert_same_rows(
        collect_rows(build_index(df).search(df)), brute_force_knn(valid_rows, [1, 2, 3])
    )


def test_deduplicates_ids_by_minimum_distance(spark):
    df = make_embeddings(
        spark, [(1, [1.0]), (1, [9.0]), (2, [2.0]), (2, [3.0]), (3, [6.0])]
    )
    result = build_index(df).search(df.filter("vec_id = 1"), k=2)
    assert_same_rows(collect_rows(result), [(1, 1, 2, 1.0), (1, 2, 3, 3.0)])


def test_queries_only_match_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(3)
    low_dim_rows = list(enumerate(rng.normal(size=(150, 5)).tolist()))
    high_dim_rows = list(enumerate(rng.normal(size=(30, 9)).tolist(), start=150))
    df = make_embeddings(spark, low_dim_rows + high_dim_rows)
    result = build_index(df).search(df, confidence=6.0)
    expected = [
        *brute_force_knn(low_dim_rows, range(150)),
        *brute_force_knn(high_dim_rows, range(150, 180)),
    ]
    assert_same_rows(collect_rows(result), expected)


def test_returns_k_neighbours_when_probed_cells_hold_fewer(spark):
    df = make_embeddings(
        spark, [(n, [float(n // 30 * 1000 + n)]) for n in range(1, 901)]
    )
    index = build_index(df)
    assert index.cells.probes[1] < 4 and index.search(df.limit(1), k=500).count() == 500


def test_query_cost_scales_sublinearly_on_clustered_vectors(spark):
    rng = np.random.default_rng(4)
    estimate_counts = []
    for size in (4000, 64_000):
        centroids = rng.normal(size=(size // 40, 6)) @ rng.normal(size=(6, 48))
        vectors = centroids[rng.integers(len(centroids), size=size)] + rng.normal(
            0, 0.05, (size, 48)
        )
        df = spark.createDataFrame(
            pa.table({"vec_id": range(size), "embedding": list(vectors)})
        )
        index = build_index(df)
        actual = set(
            collect_rows(index.search(df.filter("vec_id < 100")), "query_id", "vec_id")
        )
        expected = {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in brute_force_knn(
                list(enumerate(vectors)), range(100)
            )
        }
        assert len(actual & expected) > 0.95 * len(expected)
        assert index.measured.value < 0.7 * index.estimated.value < 0.07 * 100 * size
        estimate_counts.append(index.estimated.value)
    assert estimate_counts[1] < 8 * estimate_counts[0]


def test_empty_index_or_queries_return_no_results(spark):
    df = make_embeddings(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_embeddings(spark, [])
    assert (
        build_index(empty_df).search(df).isEmpty()
        and build_index(df).search(empty_df).isEmpty()
    )


def test_recall_on_sample(spark, large_sample):
    rows = collect_rows(
        read_table(spark, large_sample, "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    distances = {
        (query_id, vec_id): distance for query_id, _, vec_id, distance in expected
    }
    actual = nearest_neighbours(spark, large_sample).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in distances]
    assert len(actual) == len(distances) and len(hits) >= 0.97 * len(distances)
    assert [r.score for r in hits] == pytest.approx(
        [distances[r[0], r[2]] for r in hits], 1e-12
    )
