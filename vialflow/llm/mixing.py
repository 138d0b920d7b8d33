"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier trained on labelled texts gives each document a posterior over the domains,
and the document's tokens are attributed to the domains in those proportions. Each document then
gets a nonnegative sampling rate, fitted by least squares so that each domain's expected token count
matches its target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    col,
    floor,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from vialflow.llm.arrays import segment_sums, make_text_udf, to_lists, to_matrix
from vialflow.llm.ngrams import count_ngrams, hashed_ngrams
from vialflow.llm.tokens import EncodeFn, TokenizerFile
from vialflow.storage import materialize
from vialflow.workers import Batches, map_batches

DEFAULT_BUCKETS = 1 << 15

# Caps the default total at this fraction of what the scarcest domain can support, because that
# domain's remaining tokens come from documents that mostly belong to other domains.
_HEADROOM = 0.95

# Lower bound on the default total as a fraction of the corpus, in case a domain is nearly absent.
_MIN_TOTAL_FRACTION = 0.5


class ConvergenceError(RuntimeError):
    """Raised when the sampling rates do not converge within the step limit."""


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed n-grams, created by `fit_domain_classifier`."""

    domains: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, domains) matrix of posteriors. A text with no words gets the prior.

        N-grams are strongly correlated, so the log-likelihood of `n` n-grams is divided by sqrt(n).
        """
        features, offsets = hashed_ngrams(texts, self.log_likelihood.shape[1])
        log_likelihoods = [
            segment_sums(weights[features], offsets) for weights in self.log_likelihood
        ]
        scores = (
            np.stack(log_likelihoods, 1) / np.sqrt(np.diff(offsets).clip(1))[:, None]
            + self.log_prior
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Mixture:
    """The result of `fit_mixture`.

    `rates` has one row per document: `doc_id`, `n_tokens`, the most likely `domain` (the first on
    ties), `posteriors` in the classifier's domain order, `rate`, and the number of `copies` sampled
    at that rate. `documents` contains those copies with all their columns. `expected` is the
    expected token count per domain under the fitted rates; it deviates from `targets` only if they
    are infeasible within the rate bounds.
    """

    rates: DataFrame
    documents: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]


@dataclass(frozen=True)
class _RateOptimizer:
    """Accelerated projected gradient descent over the sampling rates of all documents.

    A document's gradient is the dot product of its posteriors with the scaled per-domain residuals.
    The residual history is therefore the only state needed, and each task replays it to recompute
    the rates of its documents. No per-step data is materialized, and the lineage does not grow.
    """

    start: float
    most: float
    residuals: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        prev_rates = rates = np.full(len(posteriors), self.start)
        for step, residual in enumerate(self.residuals):
            momentum = step / (step + 3)
            lookahead_residual = residual + momentum * (
                residual - self.residuals[step - 1]
            )
            unclipped_rates = (
                rates
                + momentum * (rates - prev_rates)
                - (posteriors * lookahead_residual).sum(axis=1)
            )
            prev_rates = rates
            rates = unclipped_rates.clip(0, self.most)
        return rates


def fit_domain_classifier(
    labelled_df: DataFrame,
    domains: Sequence[str],
    label: str = "domain",
    buckets: int = DEFAULT_BUCKETS,
) -> DomainClassifier:
    """Train a classifier on the `text` of all rows whose `label` column is one of `domains`.

    A domain with no words in the training data is never predicted. If no domain has any, all
    domains are equally likely.
    """
    domain_index = array_position(lit(list(domains)), col(label)) - 1
    counts = count_ngrams(
        labelled_df.filter(domain_index >= 0), buckets, domain_index, len(domains)
    )
    totals = counts.sum(axis=1)
    with np.errstate(divide="ignore"):
        log_prior = np.log(totals) if totals.any() else np.zeros(len(domains))
    log_likelihood = np.log((counts + 1) / (totals[:, None] + buckets))
    return DomainClassifier(tuple(domains), log_prior, log_likelihood)


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    most_rate: float = 4.0,
    tolerance: float = 1e-4,
    most_steps: int = 200,
    seed: int = 0,
    tokenizer_path: str | None = None,
) -> Mixture:
    """Fit sampling rates in [0, `most_rate`] that split `total_tokens` across domains by `weights`.

    The total defaults to the corpus's token count, reduced by up to half if a domain is too scarce
    to meet its target. Domains missing from `weights` get weight 0, and the weight of a domain
    absent from the corpus is redistributed among the others. Each step runs one aggregation over a
    narrow table of token counts and posteriors. The fit stops when every domain is within
    `tolerance` of its target, relative to the total, or progress has stalled. Raises
    `ConvergenceError` if neither happens within `most_steps` steps.

    Each document is sampled floor(rate) times, plus once more with probability equal to the rate's
    fractional part, determined by a hash of its id and text. A null or empty text counts as one
    end-of-text token. Duplicate rows are all counted and share the same draw, and empty input
    produces an empty mixture. Texts are never shuffled: `Mixture.documents` reclassifies them.
    """
    spark = documents.sparkSession
    encode = TokenizerFile(spark, tokenizer_path).encoder(end_id=0)
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2**53
    profile_udf = make_text_udf(
        spark,
        partial(_profile_texts, classifier=classifier, encode=encode),
        "n_tokens bigint, posteriors array<double>",
    )
    profiles = documents.select(
        "doc_id", uniform_draw.alias("luck"), profile_udf("text").alias("profile")
    )
    profiles = materialize(
        profiles.select("doc_id", "luck", "profile.*"), "domain-profiles"
    )

    domains = classifier.domains
    available_tokens = _expected_tokens(
        profiles, _RateOptimizer(1.0, most_rate), len(domains)
    )
    targets = _target_tokens(
        available_tokens, _domain_shares(weights, domains), total_tokens, most_rate
    )
    optimizer = _RateOptimizer(
        min(targets.sum() / max(available_tokens.sum(), 1), most_rate), most_rate
    )
    prev_expected = np.inf
    expected = available_tokens * optimizer.start
    abs_tolerance = tolerance * targets.sum()
    while (
        min(
            np.abs(expected - targets).max(),
            100 * np.abs(expected - prev_expected).max(),
        )
        > abs_tolerance
    ):
        if len(optimizer.residuals) == most_steps:
            max_error = np.abs(expected - targets).max() / targets.sum()
            raise ConvergenceError(
                f"after {most_steps} steps a domain's share is {max_error:.2%} off"
            )
        # This scaling bounds the gradient's Lipschitz constant by 1, so a unit step size is safe.
        residual = (expected - targets) / np.maximum(
            available_tokens, targets / most_rate
        ).clip(1)
        optimizer = replace(optimizer, residuals=(*optimizer.residuals, residual))
        prev_expected = expected
        expected = _expected_tokens(profiles, optimizer, len(domains))

    @arrow_udf("double")
    def rate_udf(posteriors: pa.Array) -> pa.Array:
        return pa.array(optimizer.rates(to_matrix(posteriors)))

    top_domain_index = array_position("posteriors", array_max("posteriors")) - 1
    rates = profiles.withColumn("rate", rate_udf("posteriors")).select(
        "doc_id",
        "n_tokens",
        lit(list(domains))[top_domain_index].alias("domain"),
        "posteriors",
        "rate",
        floor(col("rate") + col("luck")).alias("copies"),
    )
    text_rate_udf = make_text_udf(
        spark,
        lambda texts: pa.array(optimizer.rates(classifier.posteriors(texts))),
        "double",
    )
    copies = array_repeat(
        struct("*"), floor(text_rate_udf("text") + uniform_draw).cast("int")
    )
    return Mixture(
        rates,
        documents.select(inline(copies)),
        dict(zip(domains, targets.tolist())),
        dict(zip(domains, expected.tolist())),
    )


def _domain_shares(weights: Mapping[str, float], domains: Sequence[str]) -> np.ndarray:
    if not weights.keys() <= set(domains) or min(weights.values(), default=-1) < 0:
        raise ValueError(f"weights must be nonnegative and name some of {domains}")
    return np.array([weights.get(domain, 0) for domain in domains], float)


def _target_tokens(
    available_tokens: np.ndarray,
    shares: np.ndarray,
    total: float | None,
    most_rate: float,
) -> np.ndarray:
    is_active = (shares > 0) & (available_tokens >= 1)
    if not is_active.any():
        return np.zeros(len(shares))
    shares = shares * is_active / shares[is_active].sum()
    if total is None:
        feasible_total = (
            _HEADROOM
            * most_rate
            * (available_tokens[is_active] / shares[is_active]).min()
        )
        total = feasible_total.clip(
            _MIN_TOTAL_FRACTION * available_tokens.sum(), available_tokens.sum()
        )
    return shares * total


def _expected_tokens(
    profiles: DataFrame, descent: _RateOptimizer, num_domains: int
) -> np.ndarray:
    partial_sums = map_batches(
        profiles.select("n_tokens", "posteriors"),
        partial(_sum_tokens_by_domain, descent=descent),
        "domain bigint, tokens double",
    )
    totals = dict(partial_sums.groupBy("domain").sum("tokens").collect())
    return np.array([totals.get(domain, 0.0) for domain in range(num_domains)])


def _sum_tokens_by_domain(batches: Batches, descent: _RateOptimizer) -> Batches:
    for batch in batches:
        posteriors = to_matrix(batch["posteriors"])
        tokens = (descent.rates(posteriors) * batch["n_tokens"].to_numpy()) @ posteriors
        yield pa.record_batch({"domain": np.arange(len(tokens)), "tokens": tokens})


def _profile_texts(
    texts: pa.Array, classifier: DomainClassifier, encode: EncodeFn
) -> pa.Array:
    columns = [
        pa.array(np.diff(encode(texts)[1])),
        to_lists(classifier.posteriors(texts)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "posteriors"])
