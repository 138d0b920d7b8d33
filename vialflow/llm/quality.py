"""Quality-based document selection with importance resampling (Xie, Santurkar, Ma and Liang, 2023).

One bag-of-n-grams model is fitted to the target examples and one to the raw corpus. A document's
importance weight is its likelihood ratio under the two models, normalized to a standard passage
length so that long documents do not get extreme weights. Adding Gumbel noise to the log weights and
taking the top k samples k documents in proportion to weight, without replacement. The noise is about
one nat, so log weights hundreds of nats apart need temperature scaling for it to have any effect.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from vialflow.functions.numbers import truncating_div
from vialflow.llm.arrays import segment_sums, make_text_udf
from vialflow.llm.ngrams import FEATURES_PER_WORD, count_ngrams, hashed_ngrams
from vialflow.storage import materialize

DEFAULT_BUCKETS = 1 << 16
PASSAGE_WORDS = 256

# Log values are stored as fixed-point integers with this many units per nat. Integer sums are exact,
# so a document's key is the same on every recomputation and keys can be ranked by radix selection.
_FIXED_POINT_SCALE = 1 << 28
_RADIX_BITS = 16


@dataclass(frozen=True)
class ImportanceModel:
    """Log probability ratios of the target model to the raw model, one per n-gram hash bucket.

    Texts shorter than `least_words` are scored as if padded with neutral words, so that a single
    unusual word cannot dominate the score. Set it to 1 to disable padding.
    """

    log_ratios: np.ndarray
    least_words: int = 8

    def weight(self, documents: DataFrame) -> Column:
        """Return the fixed-point log weight of `text`, or null if it has no words."""
        scaled_ratios = np.rint(self.log_ratios * _FIXED_POINT_SCALE).astype(np.int64)
        weight_fn = partial(
            _log_weights, log_ratios=scaled_ratios, least_words=self.least_words
        )
        return make_text_udf(documents.sparkSession, weight_fn, "bigint")("text")


@dataclass(frozen=True)
class Selection:
    """The result of `resample`.

    `verdicts` holds `doc_id`, `log_weight`, `gumbel_key` and a `kept` flag for every document.
    `kept` holds the sampled documents with all their columns.
    """

    verdicts: DataFrame
    kept: DataFrame

    def least_share(self, shares: Iterable[Fraction]) -> Column:
        """Return the smallest sampling fraction that selects each row of `verdicts`, or null.

        All samples use the same keys, so each one is a subset of every larger one.
        """
        keys = self.verdicts.select(
            (col("gumbel_key") * _FIXED_POINT_SCALE).cast("bigint").alias("key")
        )
        total = keys.count()
        thresholds = {
            share: kth_largest(keys, "key", ceil(share * total)) for share in shares
        }
        key = col("gumbel_key") * _FIXED_POINT_SCALE
        return coalesce(
            *[when(key >= thresholds[s], float(s)) for s in sorted(thresholds)]
        )


def fit_importance_model(
    target: DataFrame,
    raw: DataFrame,
    buckets: int = DEFAULT_BUCKETS,
    smoothing: float = 20.0,
) -> ImportanceModel:
    """Fit an importance model from the n-gram counts of `text` in both DataFrames.

    Each target bucket gets a pseudocount of `smoothing`, and each raw bucket a pseudocount scaled
    to the raw total, so sparse buckets have a ratio near 1. If either input has no words, all
    ratios are 1.
    """
    target_counts, raw_counts = (count_ngrams(df, buckets)[0] for df in (target, raw))
    if not target_counts.any() or not raw_counts.any():
        return ImportanceModel(np.zeros(buckets))
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return ImportanceModel(
        np.log((target_counts + smoothing) / (expected_counts + smoothing))
    )


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    min_word_ratio: float = 0.5,
    seed: int = 0,
    share: Fraction | None = None,
    temperature: int = 1,
) -> Selection:
    """Sample `k` documents, or the fraction `share`, by Gumbel top-k on log weight / `temperature`.

    `k` defaults to the number of documents whose average per-word likelihood ratio (target to raw)
    is at least `min_word_ratio`, so a clean corpus is retained in full. Null, empty and blank texts
    have no weight and are never sampled. Rows with the same id and text share a key and are selected
    together, so duplicates, like ties at the threshold, can make the sample exceed `k`.
    Empty input yields an empty sample.

    The k-th key is computed exactly from a few histograms. Texts are never shuffled or sorted:
    `kept` recomputes their keys and filters on the threshold.
    """
    weight = model.weight(documents)
    noise = _gumbel_noise(seed)
    keys = documents.select("doc_id", weight.alias("weight"), noise.alias("noise"))
    key = truncating_div(col("weight"), temperature) + col("noise")
    keys = materialize(keys.select("doc_id", "weight", key.alias("key")), "gumbel-keys")
    if k is None and share is not None:
        k = ceil(share * keys.count())
    elif k is None:
        k = keys.filter(
            col("weight") >= log(min_word_ratio) * PASSAGE_WORDS * _FIXED_POINT_SCALE
        ).count()
    threshold = lit(kth_largest(keys, "key", k))
    verdicts = keys.select(
        "doc_id",
        (col("weight") / _FIXED_POINT_SCALE).alias("log_weight"),
        (col("key") / _FIXED_POINT_SCALE).alias("gumbel_key"),
        coalesce(col("key") >= threshold, lit(False)).alias("kept"),
    )
    return Selection(
        verdicts,
        documents.filter(truncating_div(weight, temperature) + noise >= threshold),
    )


def kth_largest(df: DataFrame, column: str, k: int) -> int | None:
    """Return the k-th largest value of a 64-bit column, or its minimum if it has fewer than k values.

    Returns None if there are no non-null values or `k` is less than 1. Uses radix selection: each
    pass builds a histogram of the next 16 bits of the values that match the prefix found so far.
    """
    candidates = df.filter(col(column).isNotNull())
    prefix = None
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        high_bits = shiftright(column, shift)
        histogram = sorted(
            candidates.groupBy(high_bits).count().collect(), reverse=True
        )
        k = min(k, sum(count for _, count in histogram))
        if k < 1:
            return None
        for prefix, count in histogram:
            if k <= count:
                break
            k -= count
        candidates = df.filter(high_bits == prefix)
    return prefix


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    return floor(-F.log(-F.log(uniform)) * _FIXED_POINT_SCALE)


def _log_weights(texts: pa.Array, log_ratios: np.ndarray, least_words: int) -> pa.Array:
    features, offsets = hashed_ngrams(texts, len(log_ratios))
    word_counts = np.diff(offsets) // FEATURES_PER_WORD
    weight_per_word = segment_sums(log_ratios[features], offsets) // word_counts.clip(
        least_words
    )
    return pa.array(weight_per_word * PASSAGE_WORDS, mask=word_counts == 0)
