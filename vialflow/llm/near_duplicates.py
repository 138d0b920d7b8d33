"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated, so exact copies add no further cost.
2. A multi-index Hamming join on the distinct sets' MinHash signatures builds candidate clusters.
3. Only clustered texts are shingled again, and every edge is verified on the full sets.
   A large cluster that is not a single group of near duplicates is resolved by `prefix_links`.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from vialflow.llm.arrays import flatten, slice_text_batches, to_binary, to_lists
from vialflow.llm.hamming import CHUNK_SYMBOLS, find_hamming_edges
from vialflow.llm.linking import PairPredicate, find_block_roots, find_spanning_edges
from vialflow.llm.minhash import (
    hamming_distance_bound,
    shingle_sets,
    minhash_signatures,
)
from vialflow.llm.prefix_links import prefix_links
from vialflow.operators.components import connected_components
from vialflow.operators.joins import bloom_semi_join, bloom_anti_join
from vialflow.operators.skew import find_skewed_keys, salted_join
from vialflow.storage import Scratch, materialize
from vialflow.workers import Batches, map_batches

# When sizing blocks, a long document counts as one row per this many shingles.
_SHINGLES_PER_ROW = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    With the default 16 `chunks` and one error per chunk, 128-symbol signatures are guaranteed to
    collide up to a Hamming distance of 31; at a similarity of 0.8 the expected distance is 26. More
    distant pairs that collide are also verified, unless the probability of a true match being that
    distant is below `risk`. Overall, the false negative rate is about 1 in 60,000 at exactly 0.8
    and 1 in ten million at 0.85. Lower thresholds need more `chunks` or `chunk_errors`.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    chunks: int = 16
    chunk_errors: int = 1
    risk: float = 1e-7
    block_rows: int = 500

    @property
    def symbols(self) -> int:
        return self.chunks * CHUNK_SYMBOLS

    @property
    def most_distance(self) -> int:
        return hamming_distance_bound(float(self.threshold), self.symbols, self.risk)


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the smallest id in the connected component, and the document with that id is
    kept. A null, empty or blank text has no shingles and matches nothing. Rows with duplicate ids
    are each evaluated on their own text. Non-null ids take precedence; a group with only null ids
    gets a null `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(documents, similarity).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document from each of the `near_duplicate_groups`, with all its columns.

    Rows with the same id and text are deduplicated. A Bloom filter on the duplicate keys lets most
    other rows skip the shuffle; only possible matches are shuffled and checked exactly.
    """
    duplicate_keys = materialize(
        _assign_duplicate_groups(documents, similarity)
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(bool_or("kept").alias("kept"), count("*").alias("copies"))
        .filter("NOT kept OR copies > 1"),
        "surplus-documents",
    )
    key = struct(col("doc_id").cast("bigint"), xxhash64("text"))
    keyed_rows = documents.select(
        key.cast(duplicate_keys.schema["key"].dataType).alias("key"),
        struct("*").alias("row"),
    )
    deduplicated = (
        bloom_semi_join(keyed_rows, ["key"], duplicate_keys)
        .dropDuplicates(["key"])
        .join(duplicate_keys.filter("NOT kept"), "key", "left_anti")
    )
    return (
        bloom_anti_join(keyed_rows, ["key"], duplicate_keys)
        .unionByName(deduplicated)
        .select("row.*")
    )


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    with Scratch(documents.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.materialize(
            map_batches(
                texts.withColumn("text_hash", xxhash64("text")),
                partial(_compute_signatures, similarity=similarity),
                "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary,"
                " signature array<bigint>",
            )
        )
        distinct_sets = scratch.materialize(
            signatures.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        max_errors = similarity.chunk_errors
        max_distance = similarity.most_distance
        block_rows = similarity.block_rows
        clusters = connected_components(
            find_hamming_edges(
                distinct_sets,
                max_errors,
                max_distance,
                block_rows,
                scratch,
                joins_crowds=True,
            )
        )
        components = connected_components(
            _find_verified_edges(texts, distinct_sets, clusters, similarity, scratch)
        )
        with_component_ids = salted_join(
            signatures.drop("signature"),
            _component_ids(distinct_sets, components),
            ["digest"],
            "left",
            spread_by=["doc_id"],
        )
        component_id = coalesce("component_id", "doc_id")
        groups = with_component_ids.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            "text_hash",
        )
        return materialize(groups, "near-duplicate-groups")


def _find_verified_edges(
    texts: DataFrame,
    distinct_sets: DataFrame,
    clusters: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    candidates = scratch.materialize(
        clusters.withColumnRenamed("component", "group").join(
            distinct_sets.drop("signature"), "node"
        )
    )
    row_weight = greatest(col("n_shingles") / _SHINGLES_PER_ROW, lit(1))
    group_sizes = candidates.groupBy("group").agg(
        count("*").alias("size"),
        ceil(F.sum(row_weight) / similarity.block_rows).alias("blocks"),
    )
    candidate_sets = map_batches(
        bloom_semi_join(texts, ["doc_id"], candidates),
        partial(_compute_shingle_sets, width=similarity.shingle_words),
        "digest binary, shingles binary",
    )
    members = scratch.materialize(
        salted_join(candidates, group_sizes, ["group"], spread_by=["node"])
        .join(candidate_sets.dropDuplicates(["digest"]), "digest")
        .select("group", "node", "size", "blocks", "shingles")
    )
    find_roots = partial(_find_component_roots, threshold=similarity.threshold)
    link_large_groups = partial(
        prefix_links, threshold=similarity.threshold, scratch=scratch
    )
    return find_spanning_edges(members, find_roots, scratch, link_large_groups)


def _component_ids(distinct_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Map each shingle set's `digest` to the smallest document id in its component."""
    labelled = distinct_sets.select("node", "digest", "doc_id").join(
        components, "node", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    min_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    with_component_ids = salted_join(
        labelled,
        min_ids,
        ["component"],
        spread_by=["node"],
        large=find_skewed_keys(components, ["component"]),
    )
    return with_component_ids.select("digest", "component_id")


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in slice_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        chunks = minhash_signatures(shingles, offsets, similarity.symbols).view(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": np.diff(offsets),
                "digest": _hash_shingle_sets(shingles, offsets),
                "signature": to_lists(chunks),
            }
        )


def _compute_shingle_sets(batches: Batches, width: int) -> Batches:
    for batch in slice_text_batches(batches):
        sets = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {"digest": _hash_shingle_sets(*sets), "shingles": to_binary(*sets)}
        )


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def _find_component_roots(
    rows: pa.RecordBatch, block: np.ndarray, threshold: Fraction
) -> np.ndarray:
    block_offsets = [*np.unique(block, return_index=True)[1].tolist(), len(block)]
    roots = [
        start
        + find_block_roots(
            block[start:end],
            _make_jaccard_predicate(rows["shingles"][start:end], threshold),
        )
        for start, end in pairwise(block_offsets)
    ]
    return np.concatenate(roots)


def _make_jaccard_predicate(sets: pa.Array, threshold: Fraction) -> PairPredicate:
    """Build an exact Jaccard predicate from bitsets over the shingles found in two or more sets."""
    shingles, offsets = flatten(sets, np.uint64)
    sizes = np.diff(offsets)
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[shingle_ids]
    row = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    column = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    words_per_row = np.count_nonzero(doc_freq > 1) // 64 + 1
    bitsets = np.zeros((len(sets), words_per_row), np.uint64)
    np.add.at(
        bitsets.ravel(),
        row * words_per_row + column // 64,
        1 << (column % 64).astype(np.uint64),
    )

    def is_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(bitsets[a] & bitsets[b]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[a] + sizes[b] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    return is_similar
