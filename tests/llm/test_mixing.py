import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    reference_token_ids,
    reference_ngram_features,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_final_plan, collect_rows
from vialflow.llm.mixing import ConvergenceError, fit_domain_classifier, fit_mixture
from vialflow.llm.queries import LANGUAGE_WEIGHTS, mixing_rates, read_table

DOMAIN_ALPHABETS = {"vowels": "aeioun", "stops": "bdgkpn", "hisses": "sfzhxn"}


def make_domain_texts(seed, domain, num_texts, max_words=30):
    rng = random.Random(seed)
    return [
        random_text(rng, rng.randint(1, max_words), DOMAIN_ALPHABETS[domain])
        for _ in range(num_texts)
    ]


def expected_domain_tokens(rates):
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rates)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (text, domain)
        for domain in DOMAIN_ALPHABETS
        for text in make_domain_texts(1, domain, 100)
    ]
    rows += [(None, "vowels"), ("no label", None), ("another label", "other")]
    labelled_df = spark.createDataFrame(rows, "text string, domain string")
    return fit_domain_classifier(labelled_df, list(DOMAIN_ALPHABETS))


def test_mixed_text_splits_posterior_between_domains(classifier):
    rng = random.Random(2)
    mixed_texts = [
        f"{random_text(rng, 9, 'aeioun')} {random_text(rng, 9, 'bdgkpn')}"
        for _ in range(200)
    ]
    posteriors = classifier.posteriors(
        pa.array([random_text(rng, 30, "sfzhxn"), None, *mixed_texts])
    )
    assert posteriors[0, 2] > 0.99
    assert posteriors[1] == pytest.approx([1 / 3] * 3, abs=0.03)
    assert posteriors[2:].mean(axis=0) == pytest.approx([0.5, 0.5, 0], abs=0.1)
    assert np.median(posteriors[2:].max(axis=1)) < 0.9


def test_posteriors_match_reference_naive_bayes(spark):
    rng, buckets = random.Random(1), 1 << 20
    rows = [
        (random_text(rng, 9, alphabet), alphabet) for alphabet in ["ab", "bc", "ab"] * 5
    ]
    labelled_df = spark.createDataFrame(rows, "text string, domain string").coalesce(1)
    model = fit_domain_classifier(labelled_df, ["ab", "bc"], buckets=buckets)
    counts = [Counter(), Counter()]
    for text, domain in rows:
        counts[model.domains.index(domain)].update(reference_ngram_features(text))
    for text in [random_text(rng, num_words, "abc") for num_words in range(1, 9)]:
        features = reference_ngram_features(text)
        likelihoods = [
            np.prod([(c[f] + 1) / (c.total() + buckets) for f in features])
            for c in counts
        ]
        scores = np.power(likelihoods, len(features) ** -0.5) * [
            c.total() for c in counts
        ]
        assert model.posteriors(pa.array([text]))[0] == pytest.approx(
            scores / scores.sum()
        )


def test_unclipped_rates_match_dense_least_squares(spark, classifier):
    texts = [
        text
        for domain in DOMAIN_ALPHABETS
        for text in make_domain_texts(2, domain, 30, 4)
    ]
    docs = documents(spark, enumerate(texts))
    weights = {"vowels": 3, "stops": 4, "hisses": 5}
    mixture = fit_mixture(docs.coalesce(1), classifier, weights, tolerance=1e-6)
    rate_rows = collect_rows(mixture.rates, "n_tokens", "posteriors", "rate")
    tokens, posteriors, rates = map(np.array, zip(*rate_rows))
    # Solve for the rates that meet the targets with the least token-weighted squared distance to 1.
    residuals = list(mixture.targets.values()) - tokens @ posteriors
    scaled_deltas, *_ = np.linalg.lstsq(posteriors.T * np.sqrt(tokens), residuals)
    assert rates == pytest.approx(1 + scaled_deltas / np.sqrt(tokens), abs=1e-4)
    with pytest.raises(ConvergenceError, match="after 1 steps"):
        fit_mixture(docs.coalesce(1), classifier, weights, tolerance=1e-6, most_steps=1)


def test_expected_tokens_meet_targets_and_copies_match_rates(spark, classifier):
    texts = [
        *make_domain_texts(3, "vowels", 600),
        *make_domain_texts(4, "stops", 200),
        *make_domain_texts(5, "hisses", 150),
    ]
    texts += map(
        " ".join,
        zip(
            make_domain_texts(6, "vowels", 300, 3),
            make_domain_texts(7, "stops", 300, 3),
        ),
    )
    rows = with_edge_case_rows(texts, long_words=500)
    docs = documents(spark, rows)
    mixture = fit_mixture(docs, classifier, {"vowels": 2, "stops": 5, "hisses": 3})
    rates = mixture.rates.collect()
    expected_tokens = [
        (doc_id, len(reference_token_ids(text)) + 1) for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in rates], expected_tokens)

    total_tokens = sum(row.n_tokens for row in rates)
    assert expected_domain_tokens(rates) / total_tokens == pytest.approx(
        [0.2, 0.5, 0.3], abs=1e-4
    )
    assert list(mixture.expected.values()) == pytest.approx(
        expected_domain_tokens(rates)
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rates)
    assert sum(row.copies for row in rates) == pytest.approx(
        sum(r.rate for r in rates), rel=0.04
    )

    assert mixture.documents.dtypes == docs.dtypes
    expected_copies = Counter(row.doc_id for row in rates for _ in range(row.copies))
    assert (
        Counter(doc_id for (doc_id,) in collect_rows(mixture.documents, "doc_id"))
        == expected_copies
    )
    assert "Exchange" not in get_final_plan(mixture.documents)


def test_scarce_domain_hits_max_rate_and_unweighted_domain_is_excluded(
    spark, classifier
):
    rng = random.Random(8)
    domains = ["vowels"] * 100 + ["stops"] * 2 + ["hisses"] * 20
    texts = [
        random_text(rng, 30_000 if n == 0 else 60, DOMAIN_ALPHABETS[d])
        for n, d in enumerate(domains)
    ]
    docs = documents(spark, enumerate(texts))
    mixture = fit_mixture(
        docs, classifier, {"vowels": 1, "stops": 1}, total_tokens=4000, most_rate=2
    )
    rates = mixture.rates.collect()
    assert {row.rate for row in rates if row.domain == "stops"} == {2}
    assert max(row.rate for row in rates if row.domain == "hisses") < 0.001
    assert mixture.expected["vowels"] == pytest.approx(2000, rel=0.01)
    assert mixture.expected["stops"] < mixture.targets["stops"] == 2000


def test_handles_empty_input_and_rejects_unknown_domains(spark, classifier):
    mixture = fit_mixture(documents(spark, []), classifier, {"vowels": 1})
    assert mixture.rates.isEmpty() and mixture.documents.isEmpty()
    untrained_classifier = fit_domain_classifier(
        documents(spark, []), ["a", "b"], label="group"
    )
    rates = fit_mixture(
        documents(spark, [(1, "some text")]), untrained_classifier, {"a": 1, "b": 1}
    ).rates
    assert collect_rows(rates, "posteriors", "domain", "rate") == [
        ([0.5, 0.5], "a", 1.0)
    ]
    with pytest.raises(ValueError):
        fit_mixture(documents(spark, []), classifier, {"clicks": 1})


def test_sample_mixture_matches_language_weights(spark, sample):
    rates = mixing_rates(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    tokens = expected_domain_tokens(rates.collect())
    assert tokens / tokens.sum() == pytest.approx(
        list(LANGUAGE_WEIGHTS.values()), abs=1e-3
    )
    unlabelled_df = rates.join(
        read_table(spark, sample, "labels"), "doc_id", "left_anti"
    )
    assert (
        np.mean(
            [
                domain == lang
                for domain, lang in collect_rows(unlabelled_df, "domain", "lang")
            ]
        )
        > 0.9
    )
