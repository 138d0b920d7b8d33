"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A text is tokenized into words, with A-Z lowercased, plus an end token. The root predicts tokens
from smoothed unigram counts. Deeper nodes are frequent contexts whose next-token distribution
diverges from that of their suffix. Each token is scored using its longest retained context.

All counts are corpus-wide, and every level grows with the corpus. N-grams are partitioned into the
buckets of `suffix_buckets`, co-located with their suffixes; only per-context sums are shuffled,
once per level. A text's score is a sum over its n-grams: each contributes its gain over its suffix,
plus its backoff if it is a retained context. Each token can therefore be scored within one bucket.
Only the hot n-grams, whose number is bounded, are broadcast.

A task needs memory of about 40 times the text size of a bucket or batch slice. Texts are never
split, so a longer text needs 40 times its own size. Documents should be read directly from files,
so that a retried task sees them in the same order.
"""

from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from vialflow.functions.numbers import truncating_div
from vialflow.llm.arrays import flatten, slice_text_batches
from vialflow.llm.parcels import HashPartitioner, unpack_records, short_lived_shuffles
from vialflow.llm.suffix_buckets import (
    END,
    BucketLayout,
    TokenContexts,
    ngram_keys,
    plan_layout,
)
from vialflow.llm.suffix_growth import (
    GAIN_FIELDS,
    TERM_DTYPE,
    TreeSettings,
    grow_tree,
    root_probability,
)
from vialflow.operators.joins import union_all
from vialflow.operators.skew import find_skewed_keys, salted_join
from vialflow.storage import materialize
from vialflow.workers import Batches, map_batches

# Score documents in this many chunks, since a chunk's shuffle is several times its text size.
_LOTS = 3

_PAYLOAD_SCHEMA = "bucket bigint, parcel binary"

# One bucket's partial score, summed over all rows with the same id and text.
_TOTAL_FIELDS = [
    ("copies", "<i8"),
    ("n_tokens", "<i8"),
    ("n_known", "<i8"),
    *GAIN_FIELDS,
]
_PARTIAL_SCORE_DTYPE = np.dtype([("document", "<i8"), *_TOTAL_FIELDS])


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree, as returned by `fit_suffix_tree`."""

    train_tokens: int
    distinct_tokens: int
    _terms: DataFrame
    _layout: Broadcast

    def retained_contexts(self) -> list[int]:
        """Return the number of contexts that passed the divergence test, by length from 1 up."""
        counts_by_length = dict(self._terms.groupBy("length").sum("retained").collect())
        return [
            counts_by_length.get(length + 1, 0)
            for length in range(self._layout.value.depth)
        ]

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute each document's log10 probability under the full tree and under the root alone.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score`.
        A null or empty text consists of just the end token. Every row is scored, including those
        with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
        """
        spark = documents.sparkSession
        hot_terms = self._terms.where("length(hot_terms) > 0").selectExpr(
            "hot_terms AS parcel"
        )
        hot_terms_bc = spark.sparkContext.broadcast(
            unpack_records(hot_terms.toArrow(), TERM_DTYPE)[0]
        )
        docs = documents.select(col("doc_id").cast("bigint"), "text")
        docs = _with_salt(docs.withColumn("document", xxhash64("doc_id", "text")))
        chunks = [docs.where(pmod("document", lit(_LOTS)) == i) for i in range(_LOTS)]
        with short_lived_shuffles(spark):
            totals = [
                _totals(chunk, self._terms, hot_terms_bc, self._layout)
                for chunk in chunks
            ]
            totals = union_all([materialize(chunk, "scores") for chunk in totals])
        skewed_keys = find_skewed_keys(totals, ["document"], counted_in="copies")
        unknown_log_prob = log10(
            root_probability(0, self.train_tokens, self.distinct_tokens)
        )
        base_score = col("n_tokens") * unknown_log_prob + col("root_gain")
        copies = col("copies")
        return salted_join(
            docs, totals, ["document"], spread_by=["salt"], large=skewed_keys
        ).select(
            "doc_id",
            *[
                truncating_div(col(name), copies).alias(name)
                for name in ("n_tokens", "n_known")
            ],
            (base_score / copies).alias("base_score"),
            ((base_score + col("context_gain")) / copies).alias("score"),
        )


def fit_suffix_tree(
    documents: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree on the entire `text` column, shuffling its tokens once for all levels.

    If there are no documents, every token is unknown and has probability 1.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    with short_lived_shuffles(spark):
        layout = spark.sparkContext.broadcast(plan_layout(texts, settings.depth))
        bucketed_tokens = map_batches(
            _with_salt(texts),
            partial(_partition_tokens, layout=layout),
            _PAYLOAD_SCHEMA,
        )
        return SuffixTree(*grow_tree(bucketed_tokens, layout, settings), layout)


def _with_salt(rows: DataFrame) -> DataFrame:
    return rows.withColumn("salt", monotonically_increasing_id())


def _partition_tokens(batches: Batches, layout: Broadcast) -> Batches:
    """Pack tokens into per-bucket payloads, with each token's `document` key if there is one."""
    for batch in slice_text_batches(batches):
        contexts = TokenContexts(batch["text"], layout.value.depth)
        partitioner, payloads = layout.value.deal(contexts, batch["salt"].to_numpy())
        columns = {"bucket": partitioner.buckets, "parcel": payloads}
        if "document" in batch.column_names:
            doc_keys = np.repeat(batch["document"].to_numpy(), contexts.counts)
            columns["documents"] = partitioner.pack(doc_keys)
        yield pa.record_batch(columns)


def _totals(
    texts: DataFrame, terms: DataFrame, head: Broadcast, layout: Broadcast
) -> DataFrame:
    def score_group(tokens: pa.Table, bucket_terms: pa.Table) -> pa.Table:
        all_terms = np.concatenate(
            [unpack_records(bucket_terms, TERM_DTYPE)[0], head.value]
        )
        return _score_bucket(tokens, all_terms, layout.value)

    bucketed_tokens = map_batches(
        texts,
        partial(_partition_tokens, layout=layout),
        f"{_PAYLOAD_SCHEMA}, documents binary",
    )
    terms_by_bucket = terms.selectExpr("bucket", "terms AS parcel").groupBy("bucket")
    partial_scores = (
        bucketed_tokens.groupBy("bucket")
        .cogroup(terms_by_bucket)
        .applyInArrow(score_group, _PAYLOAD_SCHEMA)
    )
    return partial_scores.groupBy("bucket").applyInArrow(
        _sum_partial_scores,
        "document bigint, copies bigint, n_tokens bigint, n_known bigint,"
        " root_gain double, context_gain double",
    )


def _score_bucket(rows: pa.Table, terms: np.ndarray, layout: BucketLayout) -> pa.Table:
    """Compute one bucket's partial score for each document, hash-partitioned by document key."""
    tokens = layout.tokens(rows, layout.depth + 1)
    keys = pd.Index(terms["key"].copy())
    term_indices = [keys.get_indexer(ngrams) for ngrams in ngram_keys(tokens)]
    # An n-gram without a term gets index -1, which selects the appended zero.
    root_gain = np.append(terms["root_gain"], 0).take(term_indices[0])
    context_gain = sum(map(np.append(terms["context_gain"], 0).take, term_indices))
    doc_codes, doc_keys = pd.factorize(
        flatten(rows["documents"].combine_chunks(), np.int64)[0]
    )
    partial_scores = np.empty(len(doc_keys), _PARTIAL_SCORE_DTYPE)
    partial_scores["document"] = doc_keys
    field_weights = [tokens[:, 0] == END, None, root_gain > 0, root_gain, context_gain]
    for (name, _), weights in zip(_TOTAL_FIELDS, field_weights):
        partial_scores[name] = np.bincount(doc_codes, weights)
    partitioner = HashPartitioner(doc_keys.view(np.uint64), layout.buckets)
    return pa.table(
        {"bucket": partitioner.buckets, "parcel": partitioner.pack(partial_scores)}
    )


def _sum_partial_scores(rows: pa.Table) -> pa.Table:
    partial_scores, _ = unpack_records(rows, _PARTIAL_SCORE_DTYPE)
    doc_codes, doc_keys = pd.factorize(partial_scores["document"])
    totals = {
        name: np.bincount(doc_codes, partial_scores[name]).astype(dtype)
        for name, dtype in _TOTAL_FIELDS
    }
    return pa.table({"document": doc_keys, **totals})
