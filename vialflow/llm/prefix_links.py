"""Exact prefix-filter similarity join for large groups of overlapping but mostly dissimilar sets.

Pages generated from one template are a typical case. With each set's shingles sorted rarest first,
two sets can only reach the threshold if both have enough shingles remaining from the first one they
share (Xiao, Wang, Lin and Yu, 2008). Template shingles sort last, so they generate no candidates
unless they make up nearly the whole page. Candidate generation joins only ids; full sets are
fetched for the pairs that pass the filter.

For each shingle, every set is first compared with the smallest set containing it. This connects
near duplicates with one comparison each, and afterwards only sets in different components are
paired. There are no false negatives.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    least,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from vialflow.llm.arrays import flatten
from vialflow.operators.components import connected_components
from vialflow.operators.skew import find_skewed_keys, salted_join, salted_lookup_join
from vialflow.storage import Scratch
from vialflow.workers import Batches, map_batches


def prefix_links(sets: DataFrame, threshold: Fraction, scratch: Scratch) -> DataFrame:
    """Return edges `a`, `b` that span the components of `node`s with similar `shingles`."""
    sets = scratch.materialize(sets.select("node", "shingles"))

    def can_reach_threshold(
        max_overlap: Column | str, size_col: str, other_size_col: str
    ) -> Column:
        """Check whether `max_overlap` shared shingles would be enough for sets of these sizes."""
        required = (col(size_col) + col(other_size_col)) * threshold.numerator
        return (
            least(max_overlap, other_size_col)
            * (threshold.numerator + threshold.denominator)
            >= required
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return scratch.materialize(
            _similar(scratch.materialize(pairs.distinct()), sets, threshold)
        )

    prefix_index = scratch.materialize(_build_prefix_index(sets, threshold, scratch))
    hubs = prefix_index.groupBy("shingle").agg(
        F.min("size").alias("least"),
        min_by("node", struct("size", "node")).alias("hub"),
    )
    # The overlap required with the smallest set is a lower bound for any other pairing.
    prefix_index = salted_join(prefix_index, hubs, ["shingle"], spread_by=["node"])
    scaled_overlap = col("left") * (threshold.numerator + threshold.denominator)
    prefix_index = prefix_index.filter(
        scaled_overlap >= (col("size") + col("least")) * threshold.numerator
    )
    prefix_index = scratch.materialize(prefix_index)
    hub_candidates = prefix_index.filter(
        (col("hub") != col("node")) & can_reach_threshold("left", "size", "least")
    )
    hub_edges = verify_pairs(hub_candidates.selectExpr("hub AS a", "node AS b"))

    labelled = prefix_index.join(connected_components(hub_edges), "node", "left")
    labelled = labelled.selectExpr(
        "shingle", "node", "size", "left", "nvl(component, node) AS part"
    )
    labelled = scratch.materialize(labelled)
    component_counts = labelled.groupBy("shingle", "part").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        max_by("part", struct("count", "part")).alias("main"), count("*").alias("parts")
    )
    labelled = salted_join(
        labelled, shingle_stats.filter("parts > 1"), ["shingle"], spread_by=["node"]
    )
    labelled = scratch.materialize(labelled)
    minority_entries = labelled.filter("part <> main").selectExpr(
        "shingle",
        "node AS other",
        "size AS other_size",
        "left AS other_left",
        "part AS other_part",
    )
    cross_component = salted_join(
        labelled, minority_entries, ["shingle"], spread_by=["node"]
    ).filter(
        (col("part") != col("other_part"))
        & can_reach_threshold(least("left", "other_left"), "size", "other_size")
    )
    pairs = cross_component.selectExpr(
        "least(node, other) AS a", "greatest(node, other) AS b"
    )
    return hub_edges.union(verify_pairs(pairs))


def _build_prefix_index(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return each `node`'s `size` and shared prefix `shingle`s, with suffix lengths in `left`."""
    postings = map_batches(
        sets, _explode_shingles, "node bigint, size bigint, shingle bigint"
    )
    shared_shingles = scratch.materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    skewed_keys = find_skewed_keys(shared_shingles, ["shingle"], counted_in="count")
    by_frequency_desc = sort_array(collect_list(struct("count", "shingle")), asc=False)
    return (
        salted_join(
            postings,
            shared_shingles,
            ["shingle"],
            spread_by=["node"],
            large=skewed_keys,
        )
        .groupBy("node", "size")
        .agg(by_frequency_desc["shingle"].alias("shingles"))
        .select("node", "size", posexplode("shingles").alias("commoner", "shingle"))
        .select(
            "node",
            "size",
            "shingle",
            (col("commoner") + 1).cast("bigint").alias("left"),
        )
        .filter(
            col("left") * threshold.denominator >= col("size") * threshold.numerator
        )
    )


def _explode_shingles(batches: Batches) -> Batches:
    for batch in batches:
        shingles, offsets = flatten(batch["shingles"], np.int64)
        sizes = np.diff(offsets)
        node, size = (
            np.repeat(values, sizes) for values in (batch["node"].to_numpy(), sizes)
        )
        yield pa.record_batch({"node": node, "size": size, "shingle": shingles})


def _similar(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    joined = pairs
    for side, other_side in ("ba", "ab"):
        skewed_keys = find_skewed_keys(pairs.selectExpr(f"{side} AS _link"), ["_link"])
        lookup_cols = {f"set_{side}": "shingles"}
        joined = salted_lookup_join(
            joined,
            side,
            sets,
            lookup_cols,
            "node",
            spread_by=[other_side],
            large=skewed_keys,
        )
    return map_batches(
        joined,
        partial(_filter_similar_pairs, threshold=threshold),
        "a bigint, b bigint",
    )


def _filter_similar_pairs(batches: Batches, threshold: Fraction) -> Batches:
    def is_similar(*pair: pa.BinaryScalar) -> bool:
        a, b = (np.frombuffer(scalar.as_buffer(), np.uint64) for scalar in pair)
        intersection = len(np.intersect1d(a, b, assume_unique=True))
        return intersection >= threshold * (len(a) + len(b) - intersection)

    for batch in batches:
        yield batch.select(["a", "b"]).filter(
            list(map(is_similar, batch["set_a"], batch["set_b"]))
        )
