"""Match each set to an earlier near-duplicate without an all-pairs comparison.

Matching sets share most of their rarest words, so a prefilter first drops sets that share them with
no other set. Exact duplicates are then found by grouping. The remaining sets are bucketed with
banded MinHash LSH (Indyk and Motwani, 1998) and compared only within a bucket:

* In a small bucket, each set is compared with every earlier set.
* In a large bucket, each set is compared with the earliest one, which resolves a cluster of
  near-duplicates in one step. Sets that remain unmatched go through an exact similarity join with
  all sets in large buckets, keyed on combinations of their rarest words (Wang, Li and Feng, 2012).

A set that shares any bucket with an earlier match is therefore guaranteed to be matched.
"""

from fractions import Fraction
from functools import lru_cache, partial
from itertools import combinations
from math import ceil, comb, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from vialflow.operators.joins import lookup_join, bloom_semi_join, union_all
from vialflow.operators.ordered import first_per_group
from vialflow.operators.skew import (
    find_skewed_keys,
    salted_join,
    salted_lookup_join,
    with_group_aggregates,
)
from vialflow.storage import Scratch, materialize
from vialflow.workers import Batches, map_batches

_MAX_SMALL_BUCKET_SIZE = 4

# Use the longest band for which two sets at the threshold collide with at least this probability.
_BAND_COLLISION_PROBABILITY = 1 / 12

# Use the longest signature that yields at most this many signatures per set and candidate size.
# Shorter signatures generate more candidate pairs but never miss a match.
_MAX_SIGNATURES = 64

# The prefilter runs on every set, so it uses fewer signatures.
_MAX_PREFILTER_SIGNATURES = 20

# The prefilter ranks this many of the most frequent words and treats the rest as equally rare. Any
# word order retains every set that has a match; a better order prunes more of the others.
_COMMON_WORDS = 20_000

_BUCKETS_PER_SLICE = 20_000

# Odd multipliers for mixing the bits of 64-bit integers.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03], np.uint64)


def find_earlier_similar_sets(
    rows: DataFrame, threshold: Fraction, risk: float = 0.002
) -> DataFrame:
    """Return a smaller `match_id` and the exact Jaccard `similarity` for each matched `id`.

    `words` is a sorted, non-empty array of distinct strings. Sets match if their similarity is at
    least `threshold`. `risk` is the probability that a pair exactly at the threshold shares no
    bucket; it is lower for more similar pairs. Exact duplicates are never missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with Scratch(rows.sparkSession, "similar-sets") as scratch:
        rows = _prefilter_sets(rows, threshold, scratch)
        # A hash as the leading key lets Spark sort numerically and only rarely compare the arrays.
        hashed_df = rows.withColumn("digest", xxhash64("words"))
        grouped_df = with_group_aggregates(
            hashed_df,
            ["digest", "words"],
            F.min("id").alias("match_id"),
            spread_by="id",
        )
        grouped_df = scratch.materialize(grouped_df.drop("digest"))
        match_dfs = [
            grouped_df.filter("id <> match_id").selectExpr(
                "id", "match_id", "1D AS similarity"
            )
        ]
        if threshold < 1:
            sets = grouped_df.filter("id = match_id").select("id", "words")
            match_dfs += _find_near_matches(sets, threshold, risk, scratch)
        return materialize(union_all(match_dfs), "similar-sets")


def _prefilter_sets(
    rows: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return every set that has a match, plus some false positives, shuffling only hashes.

    If most sets would pass, as with templated text, return the input as is to avoid copying it.
    """
    hashed_df = rows.select(
        "id", transform("words", lambda word: xxhash64(word)).alias("hashes")
    )
    word_groups = rows.select(explode("words").alias("word")).groupBy(
        xxhash64("word").alias("hash")
    )
    top_words = (
        word_groups.count()
        .orderBy(desc("count"), "hash")
        .limit(_COMMON_WORDS)
        .collect()
    )
    common = pa.array([word.hash for word in reversed(top_words)], pa.int64())

    hash_fn = partial(_hash_rarest_words, common=common, threshold=threshold)
    signatures_df = map_batches(hashed_df, hash_fn, "id bigint, signature bigint")
    shared_signatures_df = (
        signatures_df.groupBy("signature")
        .count()
        .filter("count > 1")
        .select("signature")
    )
    candidates_df = bloom_semi_join(
        signatures_df, ["signature"], scratch.materialize(shared_signatures_df)
    )
    candidates_df = scratch.materialize(candidates_df.select("id").distinct())
    if 2 * candidates_df.count() > rows.count():
        return rows
    return scratch.materialize(bloom_semi_join(rows, ["id"], candidates_df))


def _hash_rarest_words(
    batches: Batches, common: pa.Array, threshold: Fraction
) -> Batches:
    """Yield signatures such that any two matching sets share at least one.

    `common` holds word hashes in ascending order of frequency.
    """
    for batch in batches:
        sizes = batch["hashes"].value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            rows = batch.filter(pa.array(sizes == size))
            words = rows["hashes"].flatten()
            ranks = (
                pc.index_in(words, common).fill_null(-1).to_numpy().reshape(-1, size)
            )
            hashes = words.to_numpy().reshape(-1, size)
            hashes = np.take_along_axis(hashes, np.lexsort((hashes, ranks)), axis=1)
            signatures = [
                hashes[:, positions].sum(axis=1)
                for positions in _prefilter_positions(size, threshold)
            ]
            set_ids = pa.concat_arrays([rows["id"]] * len(signatures))
            yield pa.record_batch(
                {"id": set_ids, "signature": np.concatenate(signatures)}
            )


@lru_cache
def _prefilter_positions(size: int, threshold: Fraction) -> set[tuple[int, ...]]:
    return {
        tuple(positions)
        for other_size in _candidate_sizes(size, threshold)
        for positions in _signature_positions(
            size, other_size, threshold, _MAX_PREFILTER_SIGNATURES
        )
    }


def _candidate_sizes(size: int, threshold: Fraction) -> range:
    return range(ceil(size * threshold), floor(size / threshold) + 1)


def _find_near_matches(
    sets: DataFrame, threshold: Fraction, risk: float, scratch: Scratch
) -> list[DataFrame]:
    band_size = max(1, int(log(_BAND_COLLISION_PROBABILITY) / log(threshold)))
    num_bands = ceil(log(risk) / log(1 - threshold**band_size))
    banded_df = sets.withColumn(
        "buckets", sequence(lit(1), lit(num_bands).cast("bigint"))
    )
    members_df = _drop_singleton_buckets(_split_buckets(banded_df, band_size), scratch)
    matches_df = scratch.materialize(
        _verified(_generate_candidate_pairs(members_df), sets, threshold)
    )

    large_bucket_ids_df = (
        members_df.filter(col("size") > _MAX_SMALL_BUCKET_SIZE).select("id").distinct()
    )
    large_bucket_sets_df = scratch.materialize(sets.join(large_bucket_ids_df, "id"))
    if large_bucket_sets_df.isEmpty():
        return [matches_df]
    return [
        matches_df,
        *_match_large_buckets(large_bucket_sets_df, matches_df, threshold, scratch),
    ]


def _match_large_buckets(
    sets_df: DataFrame, matched_df: DataFrame, threshold: Fraction, scratch: Scratch
) -> list[DataFrame]:
    """Find an earlier match in `sets_df`, if one exists, for each set not in `matched_df`.

    Each set is first compared with the earliest set indexed under each of its probe signatures,
    which avoids pairing all near-duplicates with each other. If that fails, it is compared with
    every earlier set indexed under those signatures.
    """
    ranked_df = scratch.materialize(_sort_words_by_frequency(sets_df))
    index_df = _build_signatures(ranked_df, threshold, seeking=False).withColumnRenamed(
        "id", "match_id"
    )
    index_df = scratch.materialize(index_df)
    aggregates = count("*").alias("size"), F.min("match_id").alias("earliest")
    index_stats_df = scratch.materialize(index_df.groupBy("signature").agg(*aggregates))

    probe_df = _build_signatures(
        ranked_df.join(matched_df, "id", "left_anti"), threshold, seeking=True
    )
    probe_df = salted_join(probe_df, index_stats_df, ["signature"], spread_by=["id"])
    probe_df = scratch.materialize(probe_df.filter("earliest < id"))
    pairs = probe_df.selectExpr("id", "earliest AS match_id").distinct()
    earliest_matches_df = scratch.materialize(_verified(pairs, sets_df, threshold))

    probe_df = probe_df.join(earliest_matches_df, "id", "left_anti")
    skewed_keys = find_skewed_keys(index_stats_df, ["signature"], counted_in="size")
    pairs = salted_join(
        index_df, probe_df, ["signature"], spread_by=["match_id"], large=skewed_keys
    )
    pairs = pairs.filter("earliest < match_id AND match_id < id").select(
        "id", "match_id"
    )
    return [
        earliest_matches_df,
        _verified(scratch.materialize(pairs.distinct()), sets_df, threshold),
    ]


def _sort_words_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each `id` with its word `hashes`, sorted by ascending frequency across all sets."""
    words_df = sets.select("id", explode("words").alias("word"))
    words_df = words_df.select("id", xxhash64("word").alias("hash"))
    counts_df = with_group_aggregates(
        words_df, ["hash"], count("*").alias("uses"), spread_by="id"
    )
    sorted_words = sort_array(collect_list(struct("uses", "hash")))
    return counts_df.groupBy("id").agg(sorted_words["hash"].alias("hashes"))


def _build_signatures(
    ranked_df: DataFrame, threshold: Fraction, seeking: bool
) -> DataFrame:
    """Return each set's probe signatures if `seeking`, otherwise its index signatures.

    For any matching pair, a probe signature of one set equals an index signature of the other.
    """
    hash_fn = partial(_hash_signatures, threshold=threshold, seeking=seeking)
    return map_batches(ranked_df, hash_fn, "id bigint, signature bigint")


def _hash_signatures(batches: Batches, threshold: Fraction, seeking: bool) -> Batches:
    for batch in batches:
        sizes = batch["hashes"].value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            rows = batch.filter(pa.array(sizes == size))
            ids = rows["id"].to_numpy()
            hashes = (
                rows["hashes"].flatten().to_numpy().view(np.uint64).reshape(-1, size)
            )
            for other_size in _candidate_sizes(size, threshold):
                positions = _signature_positions(size, other_size, threshold)
                size_pair = np.array(
                    [size, other_size] if seeking else [other_size, size], np.uint64
                )
                step = max(1, _BUCKETS_PER_SLICE // len(positions))
                for start in range(0, len(ids), step):
                    hash_sums = (
                        hashes[start : start + step, positions].sum(axis=2).ravel()
                    )
                    signatures = (
                        hash_sums + (size_pair * _HASH_MULTIPLIERS).sum()
                    ).view(np.int64)
                    set_ids = np.repeat(ids[start : start + step], len(positions))
                    yield pa.record_batch({"id": set_ids, "signature": signatures})


def _signature_positions(
    size: int, other: int, threshold: Fraction, max_signatures: int = _MAX_SIGNATURES
) -> np.ndarray:
    """Enumerate the possible positions of the first words shared with a match of size `other`."""
    min_overlap = ceil((size + other) * threshold / (1 + threshold))
    max_unshared = max(size, other) - min_overlap
    length = 1
    while (
        length < min_overlap
        and comb(max_unshared + length + 1, max_unshared) <= max_signatures
    ):
        length += 1
    return np.array(list(combinations(range(size - min_overlap + length), length)))


def _split_buckets(placed: DataFrame, band: int) -> DataFrame:
    """Map each of a set's `buckets` to an LSH `bucket` derived from `band` MinHash values."""
    hashes = transform("words", lambda word: xxhash64(word))
    return map_batches(
        placed.select("id", "buckets", hashes.alias("hashes")),
        partial(_hash_bands, band=band),
        "id bigint, bucket bigint",
    )


def _hash_bands(batches: Batches, band: int) -> Batches:
    for batch in batches:
        all_buckets = batch["buckets"].flatten().to_numpy().view(np.uint64)
        row_indices = batch["buckets"].value_parent_indices()
        for start in range(0, len(row_indices), _BUCKETS_PER_SLICE):
            rows = batch.drop_columns("buckets").take(
                row_indices[start : start + _BUCKETS_PER_SLICE]
            )
            sizes = rows["hashes"].value_lengths().to_numpy()
            bucket = (
                all_buckets[start : start + _BUCKETS_PER_SLICE] * _HASH_MULTIPLIERS[0]
            )
            permuted = rows["hashes"].flatten().to_numpy().view(np.uint64) ^ np.repeat(
                bucket, sizes
            )
            for _ in range(band):
                permuted = (permuted ^ permuted >> 32) * _HASH_MULTIPLIERS[1]
                min_hashes = np.minimum.reduceat(permuted, np.cumsum(sizes) - sizes)
                bucket = (bucket ^ bucket >> 32 ^ min_hashes) * _HASH_MULTIPLIERS[0]
            bucket_ids = pa.array(bucket.view(np.int64))
            yield rows.drop_columns("hashes").append_column("bucket", bucket_ids)


def _drop_singleton_buckets(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep entries in buckets with multiple members, adding the bucket `size` and `earliest` id."""
    aggregates = count("*").alias("size"), F.min("id").alias("earliest")
    buckets_df = scratch.materialize(
        entries.groupBy("bucket").agg(*aggregates).filter("size > 1")
    )
    skewed_keys = find_skewed_keys(buckets_df, ["bucket"], counted_in="size")
    entries = bloom_semi_join(entries, ["bucket"], buckets_df)
    members_df = salted_join(
        entries, buckets_df, ["bucket"], spread_by=["id"], large=skewed_keys
    )
    return scratch.materialize(members_df)


def _generate_candidate_pairs(members_df: DataFrame) -> DataFrame:
    small_buckets_df = members_df.filter(
        col("size") <= _MAX_SMALL_BUCKET_SIZE
    ).selectExpr("bucket", "id AS match_id")
    pairs = members_df.filter(col("size") <= _MAX_SMALL_BUCKET_SIZE).join(
        small_buckets_df, "bucket"
    )
    earliest_pairs_df = members_df.selectExpr("id", "earliest AS match_id")
    return (
        pairs.select("id", "match_id")
        .union(earliest_pairs_df)
        .filter("match_id < id")
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter candidate pairs by exact similarity and keep the smallest `match_id` per `id`."""
    pairs = salted_lookup_join(
        pairs, "match_id", sets, {"other": "words"}, spread_by=["id"]
    )
    pairs = lookup_join(pairs, "id", sets, {"own": "words"})
    overlap = F.size(array_intersect("own", "other"))
    union_size = F.size("own") + F.size("other") - overlap
    matches_df = pairs.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    matches_df = matches_df.select(
        "id", "match_id", (overlap / union_size).alias("similarity")
    )
    return first_per_group(matches_df, ["id"], "match_id")
