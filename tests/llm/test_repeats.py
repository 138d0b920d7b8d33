"""Test repeated-passage detection by window doubling against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    random_text,
    with_edge_case_rows,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_rows,
    format_column_types,
)
from vialflow.llm import repeats
from vialflow.llm.queries import read_table, repeated_passage_digests
from vialflow.llm.repeats import longest_repeats, remove_repeated_passages


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(text, length):
    words = split_words(text)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_remove_repeats(rows, length):
    """Return each row's ID, original word count and words remaining after deduplication."""
    seen, kept_words = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        removed = set()
        for start, window in enumerate(sliding_windows(text, length)):
            if window in seen:
                removed.update(range(start, start + length))
            seen.add(window)
        kept_words[doc_id, text] = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
    return [
        (doc_id, len(split_words(text)), kept_words[doc_id, text])
        for doc_id, text in rows
    ]


def make_overlapping_texts(seed):
    """Generate texts with overlapping content.

    Covers exact and near duplicates, shared passages of varying length, repeated words
    and a two-word vocabulary.
    """
    rng = random.Random(seed)
    passage = random_text(rng, 130).split()
    original = random_text(rng, 200)
    prefixes = {n_words: " ".join(passage[:n_words]) for n_words in range(1, 130, 3)}
    texts = [
        f"{random_text(rng, 30)}\n{prefix}\t{random_text(rng, n_words)}"
        for n_words, prefix in prefixes.items()
    ]
    texts += [
        original,
        original,
        original.upper(),
        *[apply_random_edits(rng, original, 6) for _ in range(9)],
    ]
    texts += [
        "ha " * 75,
        "a b c " * 40,
        *[" ".join(rng.choices("xy", k=300)) for _ in range(9)],
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("length", [1, 7, 20, 50])
def test_passage_removal_matches_brute_force(spark, configure, length):
    configure(LARGE_SCALE_CONF)
    rows = with_edge_case_rows(make_overlapping_texts(length))
    cleaned = remove_repeated_passages(
        documents(spark, rows), length, chunk_bytes=9000
    ).collect()
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in cleaned]
    assert_same_rows(actual, brute_force_remove_repeats(rows, length))
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) for row in cleaned
    )
    assert all(
        row[name] == name for row in cleaned for name in CONFLICTING_COLUMN_NAMES
    )


@pytest.mark.parametrize("fan_out", [2, 4])
def test_multi_hop_routing_does_not_change_results(spark, fan_out):
    rows = with_edge_case_rows(make_overlapping_texts(fan_out), long_words=500)
    cleaned = remove_repeated_passages(
        documents(spark, rows), 12, fan_out=fan_out
    ).collect()
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in cleaned]
    assert_same_rows(actual, brute_force_remove_repeats(rows, 12))


def test_fan_out_bounds_task_input_for_passage_in_every_chunk(spark, monkeypatch):
    max_batches_by_hop = {}
    original_answers = repeats._answers

    def answers_spy(requests_df, level, hop=1):
        max_batches_by_hop[hop] = max(
            collect_rows(requests_df.groupBy("bucket").count(), "count")
        )[0]
        return original_answers(requests_df, level, hop)

    monkeypatch.setattr(repeats, "_answers", answers_spy)
    duplicates_df = documents(
        spark, [(doc_id, "one two three") for doc_id in range(1000)]
    )
    cleaned_df = remove_repeated_passages(
        duplicates_df, min_words=3, chunk_bytes=210, fan_out=8
    )
    assert Counter(collect_rows(cleaned_df, "n_removed")) == {(0,): 1, (3,): 999}
    assert max_batches_by_hop == {1: 8, 2: 8}


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\n\na  b\tc y\r\nb c d \n"),
        (3, None),
        (4, " "),
        (5, "a b c"),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), min_words=3).orderBy(
        "doc_id"
    )
    assert collect_rows(cleaned_df, "text", "removed") == [
        ("a b c d", []),
        (" x\n\ny\r\n", [(1, 4), (5, 8)]),
        (None, []),
        (" ", []),
        ("", [(0, 3)]),
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_passage_is_kept_once_across_distinct_texts_with_same_id(spark, doc_id):
    passage = random_text(random.Random(1), 25)
    rows = [(doc_id, f"own{i} {passage}") for i in range(12)]
    cleaned_df = remove_repeated_passages(documents(spark, rows))
    assert Counter(collect_rows(cleaned_df, "n_removed")) == {(0,): 1, (25,): 11}


def test_each_level_searches_only_spans_repeated_at_half_its_length(spark, monkeypatch):
    words_searched = {}
    original_search = repeats._search

    def search_spy(spans_df, length, *args):
        words_searched[length] = sum(
            len(split_words(text)) for (text,) in collect_rows(spans_df, "text")
        )
        return original_search(spans_df, length, *args)

    def make_text(doc_id, n_shared_words):
        return " ".join(
            [*(f"w{doc_id}.{i}" for i in range(100)), *map(str, range(n_shared_words))]
        )

    monkeypatch.setattr(repeats, "_search", search_spy)
    texts = [make_text(doc_id, 45 if doc_id < 2 else 0) for doc_id in range(30)]
    result_df = longest_repeats(documents(spark, enumerate(texts)))
    assert Counter(collect_rows(result_df, "longest_repeat")) == {(40,): 2, (0,): 28}
    assert words_searched == {5: 3090, 10: 90, 20: 90, 40: 90, 80: 90}


def test_longest_repeats_match_brute_force(spark):
    rows = with_edge_case_rows(make_overlapping_texts(2), long_words=500)
    longest = dict.fromkeys(rows, 0)
    for length in (12, 24, 48, 96, 192):
        counts = Counter(
            window for _, text in longest for window in sliding_windows(text, length)
        )
        for row in longest:
            if any(counts[window] > 1 for window in sliding_windows(row[1], length)):
                longest[row] = length
    result_df = longest_repeats(documents(spark, rows), min_words=12)
    assert_same_rows(collect_rows(result_df), [(row[0], longest[row]) for row in rows])


def test_handles_empty_input_and_cleans_up_intermediate_files(spark, shared):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    assert collect_rows(longest_repeats(documents(spark, [(1, None)]))) == [(1, 0)]
    assert not list(shared.glob("vialflow/repeats-*"))


def test_digests_match_brute_force_on_sample_data(spark, sample):
    rows = collect_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in brute_force_remove_repeats(rows, 20)
    ]
    digests_df = repeated_passage_digests(spark, sample)
    assert format_column_types(digests_df) == "bigint bigint bigint string"
    assert_same_rows(collect_rows(digests_df), expected)
