"""Hashed bag-of-n-grams features for the generative text models."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from vialflow.llm.arrays import flatten, splitmix64, slice_text_batches
from vialflow.llm.words import split_words
from vialflow.workers import Batches, map_batches

FEATURES_PER_WORD = 3

# Sentinel for a word that repeats the previous one, so all such repeats share one feature.
_REPEATED_WORD_HASH = 1


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all texts' features as a flat array, with per-text offsets.

    Each word yields three features: its unigram, its bigram with the previous word, and its
    two-byte suffix. Case and punctuation are preserved because they are strong quality signals.
    """
    words = split_words(texts, fold_case=False)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[words.starts] = 0
        return shifted

    unigrams = words.hashes()
    unigrams[unigrams == lag(unigrams)] = _REPEATED_WORD_HASH
    bigrams = splitmix64(lag(unigrams) * np.uint64(3) + unigrams)
    vocab_bytes, vocab_offsets = flatten(words.vocabulary)
    has_two_bytes = pc.binary_length(words.vocabulary).to_numpy() > 1
    last_byte, second_last_byte = (
        vocab_bytes[vocab_offsets[1:] - i].astype(np.uint64) for i in (1, 2)
    )
    suffixes = splitmix64(second_last_byte * has_two_bytes << 8 | last_byte)[
        words.codes
    ]
    features = np.stack([unigrams, bigrams, suffixes], axis=1).astype(
        np.uint32
    ) % np.uint32(buckets)
    return features.ravel(), words.offsets * FEATURES_PER_WORD


def count_ngrams(
    documents: DataFrame, buckets: int, label: Column | None = None, labels: int = 1
) -> np.ndarray:
    """Count bucket occurrences across all texts, with one row per `label` from 0 to `labels - 1`.

    Each task pre-aggregates its input, so neither the shuffle nor the result grows with text volume.
    """
    texts = documents.select(
        (lit(0) if label is None else label).alias("label"), "text"
    )
    task = partial(_count_buckets, buckets=buckets, labels=labels)
    partial_counts = map_batches(texts, task, "cell bigint, count bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(labels * buckets, np.int64)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape(labels, buckets)


def _count_buckets(batches: Batches, buckets: int, labels: int) -> Batches:
    counts = np.zeros(labels * buckets, np.int64)
    for batch in slice_text_batches(batches):
        features, offsets = hashed_ngrams(batch["text"], buckets)
        label_offsets = np.repeat(
            batch["label"].to_numpy().astype(np.int64) * buckets, np.diff(offsets)
        )
        counts += np.bincount(label_offsets + features, minlength=len(counts))
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_idx, "count": counts[nonzero_idx]})
