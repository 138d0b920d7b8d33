"""Build a suffix tree from bucketed tokens: n-gram counting, smoothing and divergence pruning.

An n-gram is co-located with its suffix, but its context is in another bucket. At each level, the
buckets therefore shuffle partial sums by context and receive whether each context is retained.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, greatest, inline, lit, when

from vialflow.functions.numbers import or_zero
from vialflow.llm.arrays import flatten, splitmix64
from vialflow.llm.parcels import HashPartitioner, unpack_records, pack_records
from vialflow.llm.suffix_buckets import NOTHING, BucketLayout, extended, ngram_keys
from vialflow.storage import BucketedPartitionStore
from vialflow.workers import Batches, map_batches

# Additive smoothing pseudocount at the root, for each token and one shared unknown token.
ROOT_PRIOR = 0.1

# An n-gram in a bucket. A hot n-gram spans many buckets; `speaks` is true only in its owner bucket.
GAIN_FIELDS = [("root_gain", "<f8"), ("context_gain", "<f8")]
_NODE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("probability", "f8"),
        ("count", "i8"),
        *GAIN_FIELDS,
        ("speaks", "?"),
    ]
)

# The score contribution of one n-gram occurrence, relative to a baseline of all unknown tokens.
TERM_DTYPE = np.dtype([("key", "<u8"), *GAIN_FIELDS])

# A bucket's partial sums for a context, and the resulting backoff record (all 0 if pruned).
_SUM_FIELDS = ["inherited", "surprise", "discounted", "seen"]
_CONTEXT_STATS_DTYPE = np.dtype(
    [("key", "<u8"), *[(name, "<f8") for name in _SUM_FIELDS]]
)
_BACKOFF_DTYPE = np.dtype([("seen", "<f8"), ("log_backoff", "<f8")])

# Tables have one row per bucket and n-gram length, with per-n-gram values packed in binary arrays.
_LEVEL_SCHEMA = "bucket bigint, length bigint"
_NGRAMS_SCHEMA = "parcel binary, counts binary"
_COUNTS_SCHEMA = (
    f"{_LEVEL_SCHEMA}, {_NGRAMS_SCHEMA}, total bigint, cold bigint,"
    " hot_keys array<bigint>, hot_counts array<bigint>"
)
_TERMS_SCHEMA = f"{_LEVEL_SCHEMA}, terms binary, hot_terms binary, retained bigint"
_GROWN_LEVEL_SCHEMA = (
    f"{_TERMS_SCHEMA}, {_NGRAMS_SCHEMA}, probability binary, context_gain binary"
)
_SMOOTHED_COLUMNS = ["probability", "context_gain"]

# Sentinel level for the partition of the stored tree that holds the final score terms.
_FINISHED_LEVEL = 0


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting a suffix tree.

    A context has up to `depth` words. It gets an explicit probability for a token if the two occur
    together at least `min_count` times, regardless of corpus size; other tokens share the remaining
    mass in proportion to the suffix distribution. Each such count is reduced by `discount`, and
    `strength` pseudocounts follow the suffix distribution. A context is retained if its count times
    its Kullback-Leibler divergence from the suffix is at least `min_divergence` nats.
    """

    depth: int = 3
    min_count: int = 2
    min_divergence: float = 3.0
    discount: float = 1.0
    strength: float = 1.0


def root_probability(count, total_tokens: int, vocab_size: int):
    return (count + ROOT_PRIOR) / (total_tokens + ROOT_PRIOR * (vocab_size + 1))


def grow_tree(
    bucketed_tokens: DataFrame, layout: Broadcast, settings: TreeSettings
) -> tuple[int, int, DataFrame]:
    """Build the tree and return the token count, vocabulary size, and `terms`/`hot_terms` table.

    Level n holds the nodes of length n and the n-gram counts of length n + 1. Levels and terms are
    stored by bucket, so they are never shuffled. A level is dropped once the next is stored.
    """
    spark = bucketed_tokens.sparkSession
    ngram_counts = bucketed_tokens.groupBy("bucket").applyInArrow(
        lambda tokens: _count_bucket_ngrams(tokens, layout.value, settings.min_count),
        _COUNTS_SCHEMA,
    )
    tree = BucketedPartitionStore(
        spark, "tree", by="level", key="bucket", buckets=layout.value.buckets
    )
    length = col("length")
    tree.add(ngram_counts.withColumn("level", greatest(length - 1, lit(1))))
    hot_counts = _collect_hot_counts(tree.rows)
    unigrams = tree[1].where(length == 1)
    total_tokens, num_cold = unigrams.agg(
        or_zero(F.sum("total")), or_zero(F.sum("cold"))
    ).first()
    vocab_size = num_cold + int((hot_counts["length"] == 1).sum())
    builder = _TreeBuilder(
        settings,
        layout,
        spark.sparkContext.broadcast(hot_counts),
        total_tokens,
        vocab_size,
    )

    for level in range(1, settings.depth + 1):
        next_level = when(length > level, length).otherwise(_FINISHED_LEVEL)
        tree.add(builder.grow(tree[level]).withColumn("level", next_level))
        tree.discard_part(level)
    leaves = map_batches(tree[settings.depth + 1], builder.leaves, _TERMS_SCHEMA)
    tree.add(leaves.withColumn("level", lit(_FINISHED_LEVEL)))
    tree.discard_part(settings.depth + 1)
    return total_tokens, vocab_size, tree[_FINISHED_LEVEL].select(leaves.columns)


def _count_bucket_ngrams(
    rows: pa.Table, layout: BucketLayout, min_count: int
) -> pa.Table:
    """Return one row of counts per length: all unigrams, and frequent or hot longer n-grams."""
    tokens = layout.tokens(rows, layout.depth + 1)
    levels = []
    positions = np.arange(len(tokens))
    keys = tokens[:, 0]
    for length in range(1, layout.depth + 2):
        codes, unique_keys = pd.factorize(keys)
        counts = np.bincount(codes)
        is_hot = layout.is_hot(unique_keys)
        should_extend = is_hot | (counts >= min_count)
        should_store = should_extend | (length == 1)
        sample_positions = np.empty(len(unique_keys), np.int64)
        sample_positions[codes] = positions
        ngram_tokens = tokens.take(sample_positions[should_store], axis=0)[
            :, :length
        ].ravel()
        level = {
            "bucket": rows["bucket"][0],
            "length": length,
            "parcel": flatten(layout.spell(ngram_tokens))[0].tobytes(),
            "counts": counts[should_store].tobytes(),
            "total": len(keys),
            "cold": np.count_nonzero(~is_hot),
            "hot_keys": unique_keys[is_hot].view(np.int64),
            "hot_counts": counts[is_hot],
        }
        levels.append(level)
        if length <= layout.depth:
            prev_tokens = tokens.ravel().take(positions * tokens.shape[1] + length)
            to_extend = np.flatnonzero(
                should_extend.take(codes) & (prev_tokens != NOTHING)
            )
            positions = positions.take(to_extend)
            keys = extended(keys.take(to_extend), prev_tokens.take(to_extend))
    return pa.Table.from_pylist(levels)


def _collect_hot_counts(ngram_counts: DataFrame) -> pd.DataFrame:
    """Collect each hot n-gram's `length`, global `count` and owner bucket (`speaker`), by key."""
    totals = (
        ngram_counts.select(
            "bucket", "length", inline(arrays_zip("hot_keys", "hot_counts"))
        )
        .groupBy("hot_keys")
        .agg(F.min("length"), F.sum("hot_counts"), F.min("bucket"))
        .toArrow()
    )
    keys, *aggregates = (column.to_numpy() for column in totals.columns)
    return pd.DataFrame(
        dict(zip(["length", "count", "speaker"], aggregates)), keys.view(np.uint64)
    )


@dataclass(frozen=True)
class _TreeBuilder:
    """Converts n-gram counts into tree nodes and score terms, one level at a time."""

    settings: TreeSettings
    layout: Broadcast
    hot_counts: Broadcast
    total: int
    distinct: int

    def grow(self, level: DataFrame) -> DataFrame:
        """Smooth each bucket's longer n-grams and finalize the score terms of its shorter ones."""
        payload_schema = "sender bigint, bucket bigint, parcel binary"
        by_bucket = level.groupBy("bucket")
        context_stats = by_bucket.applyInArrow(
            lambda rows: _Level(rows, self).evidence(), payload_schema
        )
        backoffs = context_stats.groupBy("bucket").applyInArrow(
            lambda rows: self._judge(rows), payload_schema
        )
        return by_bucket.cogroup(backoffs.groupBy("sender")).applyInArrow(
            lambda rows, responses: _Level(rows, self).settle(responses),
            _GROWN_LEVEL_SCHEMA,
        )

    def leaves(self, batches: Batches) -> Batches:
        for level in _iter_single_rows(batches):
            terms = (
                _get_level_key(level)
                | self.terms(self.nodes(level)[0])
                | {"retained": 0}
            )
            yield pa.RecordBatch.from_pylist([terms])

    def nodes(self, level: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a bucket's n-grams of one length, with corpus-wide counts, and their tokens."""
        bucket, length = _get_level_key(level).values()
        tokens = self.layout.value.tokens(level, length)
        nodes = np.zeros(len(tokens), _NODE_DTYPE)
        *_, nodes["key"] = ngram_keys(tokens)
        nodes["count"], nodes["speaks"] = (
            _column_to_numpy(level, "counts", np.int64),
            True,
        )
        is_hot = self.layout.value.is_hot(nodes["key"])
        hot_stats = self.hot_counts.value.loc[nodes["key"][is_hot]]
        nodes["count"][is_hot], nodes["speaks"][is_hot] = (
            hot_stats["count"],
            hot_stats["speaker"] == bucket,
        )
        if length == 1:
            unknown_prob = root_probability(0, self.total, self.distinct)
            nodes["probability"] = root_probability(
                nodes["count"], self.total, self.distinct
            )
            nodes["root_gain"] = np.log10(nodes["probability"] / unknown_prob)
        for name in _SMOOTHED_COLUMNS:
            if name in level.column_names and level[name][0].is_valid:
                nodes[name] = _column_to_numpy(level, name, np.float64)
        return nodes, tokens

    def terms(self, nodes: np.ndarray) -> dict[str, bytes]:
        contributes = nodes["speaks"] & (
            (nodes["root_gain"] != 0) | (nodes["context_gain"] != 0)
        )
        terms = nodes[list(TERM_DTYPE.names)].astype(TERM_DTYPE).compress(contributes)
        is_hot = self.layout.value.is_hot(terms["key"])
        return {
            "terms": terms.compress(~is_hot).tobytes(),
            "hot_terms": terms[is_hot].tobytes(),
        }

    def _judge(self, rows: pa.Table) -> pa.Table:
        """Aggregate each context's partial sums and test its KL divergence from its suffix."""
        stats, offsets = unpack_records(rows, _CONTEXT_STATS_DTYPE)
        codes, _ = pd.factorize(stats["key"])
        suffix_mass, log_ratio_sum, discounted, counts = (
            np.bincount(codes, stats[n]) for n in _SUM_FIELDS
        )
        normalizer = counts + self.settings.strength
        explicit_mass = (discounted + self.settings.strength * suffix_mass) / normalizer
        backoff_weight = (1 - explicit_mass) / (1 - suffix_mass)
        divergence = log_ratio_sum / normalizer - explicit_mass * np.log(normalizer)
        divergence += (1 - explicit_mass) * np.log(backoff_weight)
        is_retained = (explicit_mass > 0) & (
            counts * divergence >= self.settings.min_divergence
        )
        backoffs = np.zeros(len(counts), _BACKOFF_DTYPE)
        backoffs["seen"][is_retained] = counts[is_retained]
        backoffs["log_backoff"][is_retained] = np.log10(backoff_weight[is_retained])
        responses = pack_records(backoffs.take(codes), offsets)
        return rows.drop_columns("parcel").append_column("parcel", responses)


class _Level:
    """A bucket's frequent n-grams of one length, paired with the nodes one token shorter."""

    def __init__(self, rows: pa.Table, growth: _TreeBuilder):
        self._growth, settings = growth, growth.settings
        self._shorter_row, self._counted = sorted(
            [rows[:1], rows[1:]], key=_get_ngram_length
        )
        self._shorter = parents = growth.nodes(self._shorter_row)[0]
        nodes, tokens = growth.nodes(self._counted)
        # Hot n-grams were stored before their global counts were known. Mask out infrequent ones.
        self._nodes = nodes
        self._is_frequent = nodes["count"] >= settings.min_count

        (*_, suffixes), (*_, contexts) = ngram_keys(tokens[:, :-1]), ngram_keys(
            tokens[:, 1:]
        )
        self._inherited = parents["probability"][
            pd.Index(parents["key"]).get_indexer(suffixes)
        ]
        self._discounted = (
            np.maximum(nodes["count"], settings.min_count) - settings.discount
        )
        self._smoothed = self._discounted + settings.strength * self._inherited

        # Request backoffs for the n-grams' contexts and for owned nodes that may be contexts.
        self._context, contexts = pd.factorize(contexts)
        self._offered = np.flatnonzero(
            parents["speaks"] & (parents["count"] >= settings.min_count)
        )
        self._asked = np.concatenate([contexts, parents["key"][self._offered]])
        self._own = slice(len(contexts), None)
        self._route = HashPartitioner(
            splitmix64(self._asked), growth.layout.value.buckets
        )

    def evidence(self) -> pa.Table:
        """Return partial sums per context. `_judge` normalizes them, once the count is known."""
        stats = np.zeros(len(self._asked), _CONTEXT_STATS_DTYPE)
        stats["key"] = self._asked
        stats["seen"][self._own] = self._shorter["count"][self._offered]
        weighted_log_ratio = self._smoothed * np.log(self._smoothed / self._inherited)
        is_included = self._nodes["speaks"] & self._is_frequent
        for name, values in zip(
            _SUM_FIELDS, [self._inherited, weighted_log_ratio, self._discounted]
        ):
            stats[name] = np.bincount(self._context, values * is_included, len(stats))
        buckets = self._route.buckets
        payloads = self._route.pack(stats)
        sender = pa.repeat(self._counted["bucket"][0], len(buckets))
        return pa.table({"sender": sender, "bucket": buckets, "parcel": payloads})

    def settle(self, responses: pa.Table) -> pa.Table:
        """Add each retained context's log backoff to its gain, and offset it in its n-grams' gains."""
        backoffs = self._route.unpack(responses, _BACKOFF_DTYPE)
        context_backoffs = backoffs.take(self._context)
        parent_backoffs = backoffs[self._own]
        smoothed = self._smoothed / (
            context_backoffs["seen"] + self._growth.settings.strength
        )
        probability = np.where(context_backoffs["seen"] > 0, smoothed, self._inherited)
        gain = np.log10(probability / self._inherited) - context_backoffs["log_backoff"]
        child_fields = {
            name: self._counted[name][0].as_py() for name in ("parcel", "counts")
        }
        child_fields["probability"] = probability.tobytes()
        child_fields["context_gain"] = (gain * self._is_frequent).tobytes()

        self._shorter["context_gain"][self._offered] += parent_backoffs["log_backoff"]
        parent_fields = self._growth.terms(self._shorter) | {
            "retained": np.count_nonzero(parent_backoffs["seen"])
        }
        parent_row = (
            _get_level_key(self._shorter_row)
            | parent_fields
            | dict.fromkeys(child_fields)
        )
        return pa.Table.from_pylist(
            [parent_row, _get_level_key(self._counted) | child_fields]
        )


def _iter_single_rows(batches: Batches) -> Iterator[pa.Table]:
    return (pa.table(batch[i : i + 1]) for batch in batches for i in range(len(batch)))


def _get_level_key(row: pa.Table) -> dict[str, int]:
    return {"bucket": row["bucket"][0].as_py(), "length": _get_ngram_length(row)}


def _get_ngram_length(row: pa.Table) -> int:
    return row["length"][0].as_py()


def _column_to_numpy(row: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    return flatten(row[name].combine_chunks(), dtype)[0]
