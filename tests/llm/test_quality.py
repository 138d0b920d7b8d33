import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from math import log

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    reference_ngram_features,
    random_text,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows, get_final_plan, collect_rows
from vialflow.llm.ngrams import count_ngrams, hashed_ngrams
from vialflow.llm.quality import (
    PASSAGE_WORDS,
    ImportanceModel,
    fit_importance_model,
    kth_largest,
    resample,
)
from vialflow.llm.queries import (
    sample_labelled_documents,
    quality_selection,
    read_table,
    select_clean_text,
)


def make_clean_texts(seed, count):
    rng = random.Random(seed)
    return [random_text(rng, rng.randint(20, 200)) for _ in range(count)]


def test_ngram_counts_match_per_document_counts(spark):
    rows = with_edge_case_rows(make_clean_texts(1, 30))
    features = [
        hashed_ngrams(pa.array([text], pa.string()), 512)[0] for _, text in rows
    ]
    assert [len(doc_features) for doc_features in features] == [
        3 * len(words_of(text)) for _, text in rows
    ]
    expected = np.bincount(np.concatenate(features), minlength=512)
    assert count_ngrams(documents(spark, rows), 512).tolist() == [expected.tolist()]


def test_importance_weights_match_reference_model(spark):
    rng = random.Random(1)
    target, raw = (
        [random_text(rng, rng.randint(1, 12), alphabet) for _ in range(40)]
        for alphabet in ("ab", "bé")
    )
    target_counts, raw_counts = (
        Counter(f for t in texts for f in reference_ngram_features(t))
        for texts in (target, raw)
    )

    def log_weight(text):
        scale = target_counts.total() / raw_counts.total()
        ratios = [
            (target_counts[f] + 2) / (raw_counts[f] * scale + 2)
            for f in reference_ngram_features(text)
        ]
        return sum(map(log, ratios)) * PASSAGE_WORDS / max(8, len(text.split()))

    docs_df = documents(spark, enumerate(raw)).coalesce(1)
    model = fit_importance_model(
        documents(spark, enumerate(target)).coalesce(1), docs_df, 1 << 21, 2
    )
    weights = dict(
        collect_rows(resample(docs_df, model).verdicts, "doc_id", "log_weight")
    )
    assert weights == pytest.approx(dict(enumerate(map(log_weight, raw))), abs=1e-4)


def test_length_floor_controls_whether_short_low_quality_text_is_kept(spark):
    model = ImportanceModel(np.full(64, -1.0))
    docs_df = documents(spark, [(1, "x"), (2, "x y z")])
    assert collect_rows(resample(docs_df, model).kept, "doc_id") == [(1,)]
    assert resample(docs_df, replace(model, least_words=1)).kept.isEmpty()


def test_ties_at_cutoff_are_kept_and_distinct_texts_with_same_id_do_not_tie(spark):
    docs_df = documents(spark, [(7, f"text {i}") for i in range(10)] * 3)
    kept_df = resample(
        docs_df, ImportanceModel(np.zeros(64)), share=Fraction(4, 30)
    ).kept
    assert list(Counter(collect_rows(kept_df, "text")).values()) == [3, 3]


def test_kth_largest_is_exact(spark):
    rng = random.Random(1)
    values = [
        -(2**63),
        2**63 - 1,
        *[0] * 9,
        *[rng.randint(-(9**n), 9**n) for n in range(19)],
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "value bigint"
    ).cache()
    ranked = sorted(values, reverse=True)
    for k in (1, 7, 15, 26):
        assert kth_largest(df, "value", k) == ranked[k - 1]
    assert (kth_largest(df, "value", 0), kth_largest(df, "value", 99)) == (
        None,
        ranked[-1],
    )


def test_drops_low_quality_and_empty_texts_and_preserves_clean_rows(spark):
    # Deliberately corrupted texts: uppercase with extra punctuation, and a single repeated word.
    corrupted_texts = [
        text.upper().replace(" ", "!! ") for text in make_clean_texts(2, 20)
    ]
    corrupted_texts += [
        " ".join([text.split()[0]] * 50) for text in make_clean_texts(3, 20)
    ]
    clean_rows = list(
        enumerate([*make_clean_texts(4, 150), random_text(random.Random(5), 30_000)])
    )
    clean_rows += [clean_rows[0], (None, clean_rows[1][1])]
    docs_df = documents(
        spark,
        [*clean_rows, *enumerate([*corrupted_texts, None, "", " \n"], start=1000)],
    )
    model = fit_importance_model(
        documents(spark, enumerate(make_clean_texts(6, 100))), docs_df
    )
    selection = resample(docs_df, model)
    assert_same_rows(
        collect_rows(selection.kept), collect_rows(documents(spark, clean_rows))
    )
    assert "Exchange" not in get_final_plan(selection.kept)
    assert_same_rows(
        collect_rows(selection.verdicts, "doc_id", "kept"),
        [
            (doc_id, (doc_id or 0) < 1000)
            for (doc_id,) in collect_rows(docs_df, "doc_id")
        ],
    )


def test_samples_exactly_k_rows_in_proportion_to_weights(spark):
    texts = ["a b c d e f g h", "s t u v w x y z"]
    upweighted_features = hashed_ngrams(pa.array(texts[:1]), 1 << 16)[0]
    log_ratios = np.zeros(1 << 16)
    log_ratios[upweighted_features] = np.log(3) / (3 * PASSAGE_WORDS)
    docs_df = documents(spark, enumerate(texts * 10_000))
    verdicts = resample(docs_df, ImportanceModel(log_ratios), k=1000).verdicts.collect()
    sampled = [row for row in verdicts if row.kept]
    assert set(sampled) == set(sorted(verdicts, key=lambda row: -row.gumbel_key)[:1000])
    assert sum(row.doc_id % 2 == 0 for row in sampled) == pytest.approx(745, abs=45)


def test_empty_target_or_corpus_rejects_nothing(spark):
    docs_df = documents(spark, enumerate(make_clean_texts(1, 20)))
    empty_df = documents(spark, [])
    assert resample(docs_df, fit_importance_model(empty_df, docs_df)).kept.count() == 20
    selection = resample(empty_df, fit_importance_model(docs_df, empty_df))
    assert selection.kept.isEmpty() and selection.verdicts.isEmpty()


def test_labelled_documents_are_downsampled_only_above_limit(spark, sample):
    good_ids = set(
        collect_rows(
            read_table(spark, sample, "labels").filter("quality = 1"), "doc_id"
        )
    )
    capped_df, full_df = (
        sample_labelled_documents(spark, sample, "quality = 1", limit)
        for limit in (100, 999)
    )
    assert (
        set(collect_rows(capped_df, "doc_id"))
        < good_ids
        == set(collect_rows(full_df, "doc_id"))
    )
    assert capped_df.count() == pytest.approx(100, abs=25)


def test_sampled_fractions_depend_on_seed_and_exclude_low_quality_documents(
    spark, large_sample
):
    verdicts_df = quality_selection(spark, large_sample)
    assert Counter(collect_rows(verdicts_df, "least_share")) == {
        (0.1,): 1000,
        (0.5,): 4000,
        (None,): 5000,
    }
    labels_df = read_table(spark, large_sample, "labels")
    half_df = verdicts_df.dropna()
    assert half_df.filter("NOT kept").isEmpty()
    assert half_df.join(labels_df.filter("quality = 0"), "doc_id").count() < 3
    reseeded = select_clean_text(
        read_table(spark, large_sample, "documents"), large_sample, seed=1
    )
    reseeded_half_df = reseeded.verdicts.filter(
        reseeded.least_share([Fraction(1, 2)]).isNotNull()
    )
    assert 2500 < half_df.join(reseeded_half_df, "doc_id").count() < 3500


def test_selection_matches_held_out_labels_on_sample_data(
    spark, large_sample, tmp_path
):
    labels_df = read_table(spark, large_sample, "labels")
    labels_df.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample}/documents.parquet")
    verdicts_df = quality_selection(spark, str(tmp_path)).filter("doc_id % 2 = 1")
    predictions = collect_rows(verdicts_df.join(labels_df, "doc_id"), "quality", "kept")
    assert np.mean([kept for quality, kept in predictions if quality]) > 0.995
    assert np.mean([kept for quality, kept in predictions if not quality]) < 0.02
