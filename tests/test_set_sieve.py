"""Tests for pruning unmatchable sets before the costly similarity search. All data is synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import assert_same_rows, collect_rows
from vialflow.operators import set_similarity
from vialflow.storage import Scratch


def make_word_sets_df(spark, word_sets):
    return spark.createDataFrame(
        enumerate(map(sorted, word_sets)), "id long, words array<string>"
    )


def test_sets_sharing_only_common_words_are_pruned_before_banding(spark, monkeypatch):
    banded_counts = []
    original_split = set_similarity._split_buckets

    def count_and_split(bucketed_df, band):
        banded_counts.append(bucketed_df.count())
        return original_split(bucketed_df, band)

    monkeypatch.setattr(set_similarity, "_split_buckets", count_and_split)
    word_sets = [[*"abcdef", f"x{n}", f"y{n}", f"z{n % 7}"] for n in range(2000)]
    sets_df = make_word_sets_df(
        spark, [*word_sets, [*word_sets[5][1:], "g"], word_sets[9]]
    )
    matches = collect_rows(
        set_similarity.find_earlier_similar_sets(sets_df, Fraction(4, 5))
    )
    assert_same_rows(matches, [(2000, 5, 0.8), (2001, 9, 1.0)])
    assert sum(banded_counts) < 10


@pytest.mark.parametrize(
    "threshold, common_words", [(Fraction(4, 5), 5), (Fraction(2, 3), 1000)]
)
def test_prefilter_keeps_both_sets_of_every_matching_pair(
    spark, monkeypatch, threshold, common_words
):
    monkeypatch.setattr(set_similarity, "_COMMON_WORDS", common_words)
    rng, word_sets = random.Random(4), []
    for size in list(range(1, 46)) * 5:
        words = [
            f"w{n}" for n in rng.sample(range(3000), size + rng.randint(0, size // 4))
        ]
        word_sets += [set(words[:size]), set(words[rng.randint(0, size // 4) :])]
    matched_ids = {
        set_id
        for (earlier_id, a), (later_id, b) in combinations(enumerate(word_sets), 2)
        if len(a & b) >= threshold * len(a | b)
        for set_id in (earlier_id, later_id)
    }
    with Scratch(spark, "sieve") as scratch:
        candidates = collect_rows(
            set_similarity._prefilter_sets(
                make_word_sets_df(spark, word_sets), threshold, scratch
            ),
            "id",
        )
    assert len(matched_ids) > 200 and matched_ids <= {
        set_id for (set_id,) in candidates
    }
