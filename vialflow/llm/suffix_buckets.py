"""Skew-aware partitioning of corpus tokens, with their preceding context, into balanced buckets.

The n-grams ending at a token are suffixes of one another. Each token is partitioned by the shortest
of them that is not hot, so its bucket receives every occurrence of that n-gram and of all longer
ones, and a single shuffle covers all lengths. A hot n-gram, one that accounts for more than an
eighth of a bucket's tokens, is spread across many buckets instead.

A bounded sample identifies the hot n-grams and the common words, which are encoded in one to three
bytes instead of nine. The sample affects only partitioning and encoding, never the counts.
Words and n-grams are identified by 62-bit and 64-bit hashes respectively.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from vialflow.functions.numbers import or_zero
from vialflow.llm.arrays import (
    flatten,
    hash_multipliers,
    sizes_to_offsets,
    splitmix64,
    slice_text_batches,
    to_binary,
)
from vialflow.llm.parcels import HashPartitioner, unpack_records
from vialflow.llm.words import hash_strings, split_words
from vialflow.storage import Scratch
from vialflow.workers import Batches, map_batches

# Target bytes of text per bucket and in the sample.
_BUCKET_BYTES = 6 << 20
_SAMPLE_BYTES = 100 << 20

# These limit the broadcast size. A hot n-gram must account for at least this fraction of all tokens,
# so buckets become skewed beyond about a terabyte of text.
_HOT_SHARE = 1e-6
_MOST_COMMON_WORDS = 1 << 20

_MULTIPLIER = hash_multipliers(1, 0)[0]

# Integers are encoded as big-endian varints: seven bits per byte, with the continuation bit set on
# all but the last byte. A rank takes at most three bytes and a hash exactly nine.
_CONTINUATION_BIT = 0x80
_VARINT_MIN_VALUES = np.array(
    [0, *(1 << 7 * length for length in range(1, 9))], np.uint64
)

# Sized so that a block of values and its intermediate results fit in the CPU cache.
_BLOCK_SIZE = 1 << 14


def hash_tokens(words: pa.Array) -> np.ndarray:
    """Hash words to values that fit a nine-byte varint and exceed every common word's rank."""
    return hash_strings(words) >> 2 | np.uint64(1 << 62)


# End-of-text and left-padding tokens. They cannot clash with a word, which is never empty or a space.
_SEPARATORS = pa.array(["", " "])
END, NOTHING = hash_tokens(_SEPARATORS)


def extended(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by prepending one token to each."""
    extended_keys = keys * _MULTIPLIER + tokens
    for start in range(0, len(extended_keys), _BLOCK_SIZE):
        extended_keys[start : start + _BLOCK_SIZE] = splitmix64(
            extended_keys[start : start + _BLOCK_SIZE]
        )
    return extended_keys


def ngram_keys(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the unigram keys, bigram keys and so on for rows of tokens in reverse text order."""
    return accumulate(tokens.T, extended)


class TokenContexts:
    """One row of `codes` (indices into `hashes`) per token: the token and the `depth` preceding it."""

    def __init__(self, texts: pa.Array, depth: int):
        words = split_words(texts)
        end_code = len(words.vocabulary)
        pad_code = len(words.vocabulary) + 1
        codes = np.insert(words.codes, words.offsets[1:], end_code)
        self.counts = words.counts + 1
        self.hashes = hash_tokens(pa.concat_arrays([words.vocabulary, _SEPARATORS]))
        self.place = np.arange(len(codes)) - np.repeat(
            sizes_to_offsets(self.counts)[:-1], self.counts
        )
        lagged_codes = [
            np.where(self.place < lag, pad_code, np.roll(codes, lag))
            for lag in range(depth + 1)
        ]
        self.codes = np.stack(lagged_codes, axis=1)


@dataclass(frozen=True)
class BucketLayout:
    """A partitioning plan: the number of `buckets`, `common` words by rank and `hot` n-gram keys."""

    depth: int
    buckets: int
    common: pd.Index
    hot: pd.Index

    def is_hot(self, keys: np.ndarray) -> np.ndarray:
        return self.hot.get_indexer(keys) >= 0

    def deal(
        self, contexts: TokenContexts, salts: np.ndarray
    ) -> tuple[HashPartitioner, pa.Array]:
        """Return the partitioner and payloads, salting the keys of tokens whose n-grams are all hot."""
        keys = contexts.hashes[contexts.codes[:, 0]]
        hot_idx = np.flatnonzero(self.is_hot(keys))
        for codes in contexts.codes.T[1:]:
            keys[hot_idx] = extended(keys[hot_idx], contexts.hashes[codes[hot_idx]])
            hot_idx = hot_idx[self.is_hot(keys[hot_idx])]
        salt = np.repeat(salts, contexts.counts)[hot_idx]
        keys[hot_idx] = extended(
            salt.view(np.uint64), contexts.place[hot_idx].view(np.uint64)
        )
        partitioner = HashPartitioner(splitmix64(keys), self.buckets)
        codes = contexts.codes.take(partitioner.order, axis=0)
        encoded, offsets = flatten(self.spell(contexts.hashes).take(codes.ravel()))
        return partitioner, to_binary(
            encoded, offsets[partitioner.bounds * codes.shape[1]]
        )

    def spell(self, hashes: np.ndarray) -> pa.Array:
        """Encode each token as a varint of its rank if it is a common word, or of its hash otherwise."""
        rank = self.common.get_indexer(hashes)
        values = np.where(rank < 0, hashes, rank.view(np.uint64))
        offsets = sizes_to_offsets(
            np.searchsorted(_VARINT_MIN_VALUES, values, side="right")
        )
        encoded = np.empty(offsets[-1], np.uint8)
        byte_idx = offsets[1:] - 1
        high_bit = 0
        while len(values):
            encoded[byte_idx] = values.astype(np.uint8) & 0x7F | high_bit
            pending = np.flatnonzero(values >= _CONTINUATION_BIT)
            values = values.take(pending) >> 7
            byte_idx = byte_idx.take(pending) - 1
            high_bit = _CONTINUATION_BIT
        return to_binary(encoded, offsets)

    def tokens(self, rows: pa.Table, length: int) -> np.ndarray:
        """Decode the payloads in `rows` into a matrix of token hashes with `length` columns."""
        encoded, _ = unpack_records(rows, np.uint8)
        # Decode in place: each varint's end index is overwritten with its token hash.
        end_idx = np.flatnonzero(encoded < _CONTINUATION_BIT)
        common = self.common.to_numpy()
        for start in range(0, len(end_idx), _BLOCK_SIZE):
            block = end_idx[start : start + _BLOCK_SIZE]
            values = _decode_varints_ending_at(encoded, block)
            hashes = (
                common.view(np.int64).take(values, mode="clip")
                if len(common)
                else values
            )
            block[:] = np.where(values < len(common), hashes, values)
        return end_idx.view(np.uint64).reshape(-1, length)


def _decode_varints_ending_at(encoded: np.ndarray, end_idx: np.ndarray) -> np.ndarray:
    # Wrapping is safe: index -1 is the buffer's last byte, which always terminates a varint.
    last, second, third, fourth = (
        encoded.take(end_idx - lag, mode="wrap") for lag in range(4)
    )
    has_two_bytes = second >= _CONTINUATION_BIT
    has_three_bytes = has_two_bytes & (third >= _CONTINUATION_BIT)
    values = ((third & 0x7F) * has_three_bytes).astype(np.int64) << 7 | (
        second & 0x7F
    ) * has_two_bytes
    values = values << 7 | last
    hash_idx = np.flatnonzero(has_three_bytes & (fourth >= _CONTINUATION_BIT))
    digits = encoded.take(end_idx.take(hash_idx)[:, None] - np.arange(9)) & 0x7F
    values[hash_idx] = digits @ (1 << 7 * np.arange(9))
    return values


def plan_layout(texts: DataFrame, depth: int) -> BucketLayout:
    """Plan the bucket layout for the `text` column from its total size and a sample."""
    spark = texts.sparkSession
    total_bytes = texts.agg(
        or_zero(F.sum(octet_length("text"))) + F.count("*")
    ).first()[0]
    n_buckets = max(
        ceil(total_bytes / _BUCKET_BYTES), spark.sparkContext.defaultParallelism
    )
    hot_fraction = max(_HOT_SHARE, 1 / (8 * n_buckets))
    sample = texts.select("text").sample(
        min(1.0, _SAMPLE_BYTES / max(total_bytes, 1)), seed=0
    )
    count_fn = partial(_count_sample_ngrams, depth=depth, share=hot_fraction)
    counts = map_batches(sample, count_fn, "is_word boolean, key bigint, count bigint")
    with Scratch(spark, "token-sample") as scratch:
        count = col("count")
        counts = counts.groupBy("is_word", "key").agg(F.sum(count).alias("count"))
        counts = scratch.materialize(counts)
        word_counts = counts.where("is_word")
        n_tokens = word_counts.agg(or_zero(F.sum(count))).first()[0]
        common_words = (
            word_counts.where(count > 1)
            .orderBy(count.desc(), "key")
            .limit(_MOST_COMMON_WORDS)
        )
        hot_ngrams = counts.where(count >= n_tokens * hot_fraction / 2)
        key_arrays = [
            df.select("key").toArrow()["key"].to_numpy()
            for df in (common_words, hot_ngrams)
        ]
    return BucketLayout(
        depth,
        n_buckets,
        *[pd.Index(keys.view(np.uint64)).unique() for keys in key_arrays]
    )


def _count_sample_ngrams(batches: Batches, depth: int, share: float) -> Batches:
    """Count all words, plus longer n-grams with a relative frequency of at least `share` / 2 per slice.

    An n-gram that reaches `share` over the whole sample loses at most half its count to this pruning.
    """
    for batch in slice_text_batches(batches):
        contexts = TokenContexts(batch["text"], depth)
        tokens = contexts.hashes[contexts.codes]
        keys = None
        min_count = len(tokens) * share / 2
        for lag in range(depth + 1):
            keys = extended(keys, tokens[:, lag]) if lag else tokens[:, 0]
            key_codes, distinct_keys = pd.factorize(keys)
            counts = np.bincount(key_codes)
            columns = {
                "is_word": np.full(len(counts), not lag),
                "key": distinct_keys.view(np.int64),
            }
            yield pa.record_batch({**columns, "count": counts}).filter(
                (counts >= min_count) | (not lag)
            )
            is_hot_candidate = (counts >= min_count)[key_codes]
            tokens = tokens[is_hot_candidate]
            keys = keys[is_hot_candidate]
