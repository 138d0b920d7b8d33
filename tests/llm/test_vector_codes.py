"""Test product quantization, partitioned by cluster, against a pure-Python Lloyd's k-means."""

import hashlib
import math
import random
from collections import Counter

import pytest

from tests.llm.corpora import INVALID_VECTORS, make_labelled_embeddings
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_rows,
    get_shuffle_stats,
    format_column_types,
)
from vialflow.llm import vector_codes
from vialflow.llm.queries import compressed_vectors, read_table
from vialflow.llm.vector_codes import read_codes, train_codebooks, write_codes


def reference_kmeans(vectors, n_subspaces=8, n_centroids=16, rounds=6):
    """Return the codebooks, each vector's code and error, and subvector reassignments per round."""
    width = math.ceil(max(map(len, vectors)) / n_subspaces)
    fixed_point = [
        [math.floor(4096 * x) for x in vector] + [0] * n_subspaces * width
        for vector in vectors
    ]
    codebooks = []
    subspace_results = []
    reassignments = [0] * rounds

    def find_nearest_centroid(codebook, subvector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), i)
            for i, centroid in enumerate(codebook)
        )

    for subspace in range(n_subspaces):
        subvectors = [
            vector[subspace * width : (subspace + 1) * width] for vector in fixed_point
        ]
        codebook, prev_assignments = subvectors[:n_centroids], [None] * len(subvectors)
        for iteration in range(rounds):
            assignments = [
                find_nearest_centroid(codebook, subvector)[1]
                for subvector in subvectors
            ]
            reassignments[iteration] += sum(
                new != old for new, old in zip(assignments, prev_assignments)
            )
            for cluster in set(assignments):
                members = [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == cluster
                ]
                codebook[cluster] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
            prev_assignments = assignments
        codebooks.append(codebook)
        subspace_results.append(
            [find_nearest_centroid(codebook, subvector) for subvector in subvectors]
        )
    codes = [
        (bytes(i for _, i in row), sum(error for error, _ in row))
        for row in zip(*subspace_results)
    ]
    return codebooks, codes, reassignments


def random_rows(seed, count, dim):
    rng = random.Random(seed)
    return [(n, [rng.gauss(0, 0.3) for _ in range(dim)], n % 3) for n in range(count)]


def test_codes_match_reference_kmeans_on_edge_cases(spark, configure):
    configure(LARGE_SCALE_CONF)
    rows = random_rows(1, 200, 10)
    # Duplicate vectors produce identical initial centroids; ties always go to the first one.
    rows = [(n, rows[n if n % 3 else 0][1], label) for n, _, label in rows]
    rows += [
        (200, [], None),
        (201, [-0.5], 1),
        (201, [-0.5], 1),
        (None, [0.25] * 11, 2),
    ]
    invalid_rows = [(-n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)]
    df = make_labelled_embeddings(spark, invalid_rows + rows[::-1])
    codebooks = train_codebooks(df, parts=4, entries=7, rounds=3)
    centroids, codes, _ = reference_kmeans([vector for _, vector, _ in rows], 4, 7, 3)
    assert codebooks.entries.tolist() == centroids
    expected = [(row[0], *code) for row, code in zip(rows, codes)]
    assert_same_rows(
        collect_rows(codebooks.encode(df), "vec_id", "code", "error"), expected
    )


def test_only_reassigned_subvectors_are_shuffled(spark, monkeypatch, shared):
    shuffled_row_counts = []
    original_migrate = vector_codes._migrate
    original_totals = vector_codes._owner_totals

    def migrate_spy(*args):
        shuffled_row_counts.extend(
            n_rows for _, n_rows in get_shuffle_stats(original_migrate(*args))
        )
        return original_migrate(*args)

    def totals_spy(*args, **kwargs):
        assert not get_shuffle_stats(original_totals(*args, **kwargs))
        return original_totals(*args, **kwargs)

    monkeypatch.setattr(vector_codes, "_migrate", migrate_spy)
    monkeypatch.setattr(vector_codes, "_owner_totals", totals_spy)
    rows = random_rows(2, 400, 8)
    tables_before = spark.catalog.listTables()
    train_codebooks(make_labelled_embeddings(spark, rows), parts=2, rounds=4)
    assert (
        shuffled_row_counts
        == reference_kmeans([vector for _, vector, _ in rows], 2, rounds=4)[2]
    )
    assert shuffled_row_counts[0] == 800 > 4 * shuffled_row_counts[-1] > 0
    assert spark.catalog.listTables() == tables_before and not list(
        shared.glob("vialflow/members-*")
    )


def test_round_trip_is_lossless_with_fewer_vectors_than_centroids(spark):
    rows = [(1, [0.5, -0.25, 0.0, 1.0], 0), (2, [0.125, 2.0, -1.0, 1.0], 0)]
    df = make_labelled_embeddings(spark, rows)
    codebooks = train_codebooks(df, parts=2)
    decoded_df = codebooks.decode(codebooks.encode(df).drop("embedding"))
    assert_same_rows(collect_rows(decoded_df, "vec_id", "embedding", "error"), rows)


def test_decode_preserves_nulls_and_rejects_wrong_length_codes(spark):
    codebooks = train_codebooks(
        make_labelled_embeddings(spark, [(1, [0.5, 1.0], 0)]), parts=2, rounds=0
    )

    def decode(*codes):
        codes_df = spark.createDataFrame(
            [(code,) for code in codes], "code binary"
        ).coalesce(1)
        return [
            vector
            for (vector,) in collect_rows(codebooks.decode(codes_df), "embedding")
        ]

    assert decode(None, bytes(2), None, bytes(2)) == [None, [0.5, 1.0]] * 2
    assert decode(None) == [None]
    with pytest.raises(Exception, match="codes of 2 bytes"):
        decode(bytes(1), bytes(3))


def test_codes_are_stored_with_their_codebooks(spark, target):
    def write_and_read(rows):
        df = make_labelled_embeddings(spark, rows)
        assert write_codes(df, train_codebooks(df, parts=2, rounds=0), target) == len(
            rows
        )
        return read_codes(spark, target)

    versions = [
        [(1, [0.5, -0.25], 0), (2, [2.0, 1.0], None)],
        [(3, [-1.0, 0.0, 4.0, 1.5], 1)],
        [],
    ]
    for rows, (codes_df, codebooks) in zip(
        versions, [write_and_read(rows) for rows in versions]
    ):
        assert "embedding" not in codes_df.columns
        assert_same_rows(
            collect_rows(codebooks.decode(codes_df), "vec_id", "embedding", "label"),
            rows,
        )


def test_handles_empty_input_and_rejects_out_of_range_values(spark):
    empty_df = make_labelled_embeddings(spark, [])
    assert train_codebooks(empty_df).encode(empty_df).isEmpty()
    with pytest.raises(ValueError, match="too large"):
        train_codebooks(make_labelled_embeddings(spark, [(1, [1e30], 0)]))


def test_codes_match_reference_on_sample_data_with_null_labels(spark, sample, tmp_path):
    df = read_table(spark, sample, "embeddings").orderBy("vec_id")
    df = df.selectExpr("vec_id", "embedding", "nullif(label, 3) AS label")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, vectors, labels = zip(*collect_rows(df))
    codebooks, codes, _ = reference_kmeans(vectors)
    serialized = ",".join(
        str(value)
        for codebook in codebooks
        for centroid in codebook
        for value in centroid
    )
    digest = hashlib.sha256(serialized.encode()).hexdigest()
    error_by_label = Counter()
    for label, (_, error) in zip(labels, codes):
        error_by_label[label] += error
    result_df = compressed_vectors(spark, str(tmp_path))
    assert format_column_types(result_df) == "bigint string bigint bigint string"
    assert_same_rows(
        collect_rows(result_df),
        [
            (vec_id, c.hex(), e, error_by_label[label], digest)
            for vec_id, label, (c, e) in zip(ids, labels, codes)
        ],
    )
