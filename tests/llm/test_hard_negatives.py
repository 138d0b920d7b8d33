"""Test slot-decomposed hard negative mining against a brute-force sort per anchor."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import INVALID_VECTORS, make_labelled_embeddings
from tests.support import LARGE_SCALE_CONF, assert_same_rows, collect_rows
from vialflow.llm import hard_negatives, queries
from vialflow.llm.hard_negatives import MiningConfig, mine_hard_negatives


def brute_force_hard_negatives(rows, anchor_stride, config=MiningConfig()):
    rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (-sum(map(math.prod, zip(anchor_vector, vector))), vec_id, label)
            for vec_id, vector, label in rows
        ]
        ranked = [
            (vec_id, -score, label)
            for score, vec_id, label in sorted(scored)
            if vec_id != anchor_id
        ]
        positives = [
            (vec_id, score) for vec_id, score, label in ranked if label == anchor_label
        ]
        for positive_id, positive_score in positives[: config.positives]:
            candidates = [
                (vec_id, score)
                for vec_id, score, label in ranked
                if label != anchor_label
                and config.lowest * positive_score
                <= score
                <= config.highest * positive_score
            ]
            for rank, (negative_id, score) in enumerate(
                candidates[: config.negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def make_rows_with_ties(seed, num_rows):
    """Generate rows with frequent ties and boundary scores. A third share the same vector."""
    rng = random.Random(seed)
    vectors = [[rng.randint(-2, 4) / 256 for _ in range(4)] for _ in range(num_rows)]
    labels = [rng.choice([0, 0, 0, 1, 2, rng.randint(3, 40)]) for _ in range(num_rows)]
    return [(n - 20, vectors[n if n % 3 else 0], labels[n]) for n in range(num_rows)]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(block_values=200),
        MiningConfig(
            positives=30,
            negatives=7,
            lowest=Fraction(2, 3),
            highest=1,
            block_values=500,
        ),
    ],
)
def test_triplets_match_brute_force(spark, configure, mining):
    configure(LARGE_SCALE_CONF)
    rows = make_rows_with_ties(1, 300)
    result = mine_hard_negatives(
        make_labelled_embeddings(spark, rows), col("vec_id") % 2 == 0, mining
    )
    expected = list(brute_force_hard_negatives(rows, 2, mining))
    assert_same_rows(collect_rows(result), expected)
    assert len(expected) > 1000


def test_threshold_pruning_preserves_rows_and_ties_in_large_block(spark):
    rng = random.Random(3)
    gaussian_rows = [
        (n, [rng.gauss(0, 0.02) for _ in range(4)], n % 4) for n in range(3000, 5000)
    ]
    rows = rng.sample(make_rows_with_ties(3, 3000) + gaussian_rows, 5000)
    result = mine_hard_negatives(
        make_labelled_embeddings(spark, rows), col("vec_id") % 17 == 0
    )
    assert_same_rows(collect_rows(result), brute_force_hard_negatives(rows, 17))


@pytest.mark.parametrize("largest", [127, 128, 32768])
def test_components_at_integer_type_limits_do_not_overflow(spark, largest):
    rows = [
        (n, [(largest - 9 * n) / 256, -largest / 256 * (n < 3)], n // 3)
        for n in range(9)
    ]
    config = MiningConfig(lowest=Fraction(1, 4))
    result = mine_hard_negatives(
        make_labelled_embeddings(spark, rows), lit(True), config
    )
    expected = list(brute_force_hard_negatives(rows, 1, config))
    assert_same_rows(collect_rows(result), expected)
    assert expected


def test_score_window_is_inclusive_and_spans_lower_slots(spark):
    same_label_scores = [1, 100, 90, 0, -10]
    other_label_scores = [96, 95, 60, 50, 45, 44, 0, -7]
    rows = [
        (n, [score / 256], int(n >= len(same_label_scores)))
        for n, score in enumerate(same_label_scores + other_label_scores)
    ]
    result = mine_hard_negatives(
        make_labelled_embeddings(spark, rows), col("vec_id") == 0
    )
    assert_same_rows(
        collect_rows(result, "positive_score", "rank", "negative_score"),
        [
            (100, 1, 95),
            (100, 2, 60),
            (100, 3, 50),
            (90, 1, 60),
            (90, 2, 50),
            (90, 3, 45),
        ]
        + [(0, 1, 0)],
    )


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [
        *make_rows_with_ties(2, 40),
        (50, [], 0),
        (51, [0.02], 1),
        (52, [0.01] * 9, 0),
    ]
    ignored_rows = [
        (n, vector, 0) for n, vector in enumerate(INVALID_VECTORS, start=100)
    ]
    ignored_rows += [
        (200, [0.01] * 4, None),
        (None, [0.01] * 4, 1),
        (51, [0.03], 1),
        *valid_rows[:9],
    ]
    result = mine_hard_negatives(
        make_labelled_embeddings(spark, valid_rows + ignored_rows), lit(True)
    )
    assert_same_rows(collect_rows(result), brute_force_hard_negatives(valid_rows, 1))


def test_task_output_per_slot_is_bounded_for_dense_windows(spark, monkeypatch):
    output_counts = []
    map_tiles = hard_negatives.map_tiles

    def count_and_map(*args):
        output_counts.append(map_tiles(*args).count())
        return map_tiles(*args)

    monkeypatch.setattr(hard_negatives, "map_tiles", count_and_map)
    rows = [(n, [4 - n / 10], 0) for n in range(6)] + [
        (n, [n / 1000], 1) for n in range(6, 4000)
    ]
    result = mine_hard_negatives(
        make_labelled_embeddings(spark, rows), col("vec_id") == 0
    )
    assert output_counts == [5, 15] and result.count() == 15


def test_handles_empty_input_and_rejects_oversized_components(spark):
    assert mine_hard_negatives(make_labelled_embeddings(spark, []), lit(True)).isEmpty()
    with pytest.raises(ValueError, match="too large"):
        mine_hard_negatives(
            make_labelled_embeddings(spark, [(1, [1e30], 0)]), lit(True)
        )


def test_sample_triplets_match_brute_force(spark, sample):
    rows = collect_rows(
        queries.read_table(spark, sample, "embeddings"), "vec_id", "embedding", "label"
    )
    assert_same_rows(
        collect_rows(queries.hard_negatives(spark, sample)),
        brute_force_hard_negatives(rows, 50),
    )
