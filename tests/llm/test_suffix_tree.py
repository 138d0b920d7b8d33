"""Test the suffix tree against a dictionary-based reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, random_text, with_edge_case_rows, words_of
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_rows,
    get_shuffle_stats,
)
from vialflow.llm import suffix_buckets, suffix_growth, suffix_tree
from vialflow.llm.queries import read_table, suffix_tree_scores
from vialflow.llm.suffix_tree import TreeSettings, fit_suffix_tree


def tokens_of(text):
    return (*words_of(text), None)


class ReferenceSuffixTree:
    def __init__(self, texts, settings):
        self.settings = settings
        self.counts = Counter(
            tokens[start:end]
            for tokens in map(tokens_of, texts)
            for start in range(len(tokens))
            for end in range(
                start + 1, min(start + settings.depth + 1, len(tokens)) + 1
            )
        )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[(token,)] for token in self.vocabulary)
        self.followers = defaultdict(list)
        for ngram, count in self.counts.items():
            if count >= settings.min_count:
                self.followers[ngram[:-1]].append(ngram[-1])
        self.state = cache(self._state)

    def probability(self, context, token):
        if not context:
            return (self.counts[(token,)] + 0.1) / (
                self.total + 0.1 * (len(self.vocabulary) + 1)
            )
        probs, backoff = self.state(context)
        return (
            probs[token]
            if token in probs
            else backoff * self.probability(context[1:], token)
        )

    def scores(self, text):
        tokens = tokens_of(text)
        depth = self.settings.depth
        contexts = [tokens[max(0, i - depth) : i] for i in range(len(tokens))]
        return (
            len(tokens),
            sum((token,) in self.counts for token in tokens),
            sum(log10(self.probability((), token)) for token in tokens),
            sum(map(log10, map(self.probability, contexts, tokens))),
        )

    def _state(self, context):
        settings = self.settings
        context_count = self.counts[context]
        parent_probs = {
            token: self.probability(context[1:], token)
            for token in self.followers[context]
        }
        probs = {
            token: (
                self.counts[(*context, token)]
                - settings.discount
                + settings.strength * parent_prob
            )
            / (context_count + settings.strength)
            for token, parent_prob in parent_probs.items()
        }
        remaining_mass = 1 - sum(probs.values())
        backoff = remaining_mass / (1 - sum(parent_probs.values()))
        divergence = sum(
            probs[t] * log(probs[t] / parent_probs[t]) for t in probs
        ) + remaining_mass * log(backoff)
        return (
            (probs, backoff)
            if context_count * divergence >= settings.min_divergence
            else ({}, 1)
        )


def make_texts_with_phrases(seed, count):
    """Mix random words with phrases whose last word depends on up to three preceding words."""
    rng = random.Random(seed)
    phrases = [
        "Open the red door",
        "close the red book",
        "open the blue box",
        "over and out",
    ]
    return [
        " ".join(
            f"{random_text(rng, 4)} {rng.choice(phrases)}"
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "settings", [TreeSettings(), TreeSettings(depth=2, min_count=21)]
)
def test_scores_match_reference_tree(spark, configure, settings):
    train_rows = with_edge_case_rows(make_texts_with_phrases(1, 150), long_words=1000)
    eval_rows = with_edge_case_rows([*make_texts_with_phrases(2, 40), "unseen " * 500])
    configure({**LARGE_SCALE_CONF, "spark.vialflow.maxGroupRows": 100})
    tree = fit_suffix_tree(documents(spark, train_rows), settings)
    reference = ReferenceSuffixTree([text for _, text in train_rows], settings)
    assert (tree.train_tokens, tree.distinct_tokens) == (
        reference.total,
        len(reference.vocabulary),
    )
    assert len(tree.retained_contexts()) == settings.depth and all(
        tree.retained_contexts()
    )
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows]
    assert_same_rows(collect_rows(tree.score(documents(spark, eval_rows))), expected)


@pytest.mark.parametrize(
    "layout",
    [
        {"_BUCKET_BYTES": 300},
        {"_HOT_SHARE": 4, "_MOST_COMMON_WORDS": 0},
        {"_SAMPLE_BYTES": 900},
    ],
)
def test_scores_are_independent_of_broadcast_layout(
    spark, configure, monkeypatch, layout
):
    for name, value in layout.items():
        monkeypatch.setattr(suffix_buckets, name, value)
    configure(LARGE_SCALE_CONF)
    train_rows = with_edge_case_rows(make_texts_with_phrases(1, 150), long_words=1000)
    eval_rows = with_edge_case_rows(make_texts_with_phrases(2, 40), long_words=2000)
    reference = ReferenceSuffixTree([text for _, text in train_rows], TreeSettings())
    scores_df = fit_suffix_tree(documents(spark, train_rows)).score(
        documents(spark, eval_rows)
    )
    assert_same_rows(
        collect_rows(scores_df),
        [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows],
    )


def test_stored_tree_is_not_shuffled_and_leaves_no_catalog_tables(spark, monkeypatch):
    shuffle_counts = []
    original_grow = suffix_growth._TreeBuilder.grow
    original_totals = suffix_tree._totals

    def track_shuffles(func):
        def wrapper(*args):
            df = func(*args)
            shuffle_counts.append(len(get_shuffle_stats(df)))
            return df

        return wrapper

    monkeypatch.setattr(
        suffix_growth._TreeBuilder, "grow", track_shuffles(original_grow)
    )
    monkeypatch.setattr(suffix_tree, "_totals", track_shuffles(original_totals))
    monkeypatch.setattr(suffix_tree, "_LOTS", 1)
    rows = with_edge_case_rows(make_texts_with_phrases(1, 40), long_words=100)
    settings = TreeSettings(depth=1)
    tables_before = spark.catalog.listTables()
    scores_df = fit_suffix_tree(documents(spark, rows), settings).score(
        documents(spark, rows)
    )
    # Training shuffles context statistics and pruning decisions; scoring shuffles tokens
    # and their partial scores.
    assert shuffle_counts == [2, 2] and spark.catalog.listTables() == tables_before
    reference = ReferenceSuffixTree([text for _, text in rows], settings)
    assert_same_rows(
        collect_rows(scores_df),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_learns_phrase_seen_twice_among_millions_of_tokens(spark):
    phrase = "quartz owls hum softly"
    texts = [phrase, phrase, *["a b c " * 1000] * 700]
    tree = fit_suffix_tree(documents(spark, enumerate(texts)))
    actual = collect_rows(tree.score(documents(spark, [(0, phrase)])))
    assert_same_rows(
        actual, [(0, *ReferenceSuffixTree(texts, TreeSettings()).scores(phrase))]
    )
    *_, base_score, score = actual[0]
    assert tree.train_tokens > 2_000_000 and score > base_score + 15


def test_buckets_stay_balanced_with_duplicates_hot_bigram_and_null_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_buckets, "_BUCKET_BYTES", 20_000)
    rng = random.Random(1)
    texts = ["one and the same line"] * 10_000 + [None] * 30_000
    texts += [" of the ".join(random_text(rng, 20).split()) for _ in range(2000)]
    layout = suffix_buckets.plan_layout(documents(spark, enumerate(texts)), depth=3)
    contexts = suffix_buckets.TokenContexts(pa.array(texts), depth=3)
    route, payloads = layout.deal(contexts, np.arange(len(texts)))
    sizes = np.diff(route.bounds)
    assert len(sizes) == layout.buckets > 30 and sizes.max() < 1.5 * sizes.mean()
    unpacked = layout.tokens(pa.table({"parcel": payloads}), 4)
    assert np.array_equal(unpacked, contexts.hashes[contexts.codes[route.order]])


def test_probabilities_sum_to_one_and_uninformative_contexts_are_pruned():
    reference = ReferenceSuffixTree(make_texts_with_phrases(1, 300), TreeSettings())
    for context in [
        (),
        ("a",),
        ("the", "red"),
        ("open", "the", "red"),
        ("never", "seen"),
    ]:
        probs = [
            reference.probability(context, token)
            for token in [*reference.vocabulary, "unknown"]
        ]
        assert sum(probs) == pytest.approx(1)
    assert reference.probability(("the", "red"), "door") == pytest.approx(0.5, abs=0.1)
    assert reference.probability(("open", "the", "red"), "door") > 0.98
    assert reference.state(("over", "and")) == ({}, 1)


def test_empty_corpus_yields_no_known_tokens_and_zero_scores(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert collect_rows(tree.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert tree.score(documents(spark, [])).isEmpty()


def test_contexts_improve_held_out_scores_on_sample_data(spark, sample):
    rows = collect_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    unigram_model = ReferenceSuffixTree(
        [text for doc_id, text in rows if not is_held_out[doc_id]],
        TreeSettings(depth=0),
    )
    actual = suffix_tree_scores(spark, sample).collect()
    assert_same_rows(
        [(*r[:2], r.train_tokens, r.n_tokens, r.n_known, r.base_score) for r in actual],
        [
            (
                doc_id,
                is_held_out[doc_id],
                unigram_model.total,
                *unigram_model.scores(text)[:3],
            )
            for doc_id, text in rows
        ],
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(r.score - r.base_score for r in held_out) > 0.3 * sum(
        r.n_tokens for r in held_out
    )
