"""Connected components within groups, without listing all pairs or loading a group into one task.

Each group is hash-partitioned into blocks of bounded size, and a few of its members, the pivots,
are replicated to every block. Each block computes its local components. Components that contain
pivots are thereby connected across all blocks, which resolves a group of near-duplicates in linear
time. Only the unmatched nodes (`stray`), which are not connected to the main pivot component, are
then compared with the other blocks, so no link is lost. That pass costs O(unmatched * members), so
a hot group, one with many unmatched nodes, can be delegated to a fallback instead.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from vialflow.operators.components import union_sets
from vialflow.operators.skew import salted_join
from vialflow.storage import Scratch
from vialflow.workers import Batches, map_batches

# Returns a boolean mask of which row pairs (`a[i]`, `b[i]`) are linked.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Takes member rows and their block ids in ascending order. Returns each row's root: the index of
# the first row of its component within the block.
ComponentFinder = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

_NUM_PIVOTS = 16

# A group is hot if its unmatched nodes fill more than this many blocks.
_MAX_UNMATCHED_BLOCKS = 2

_ASSIGNMENT_SCHEMA = "group bigint, node bigint, root bigint, stray boolean"


def find_spanning_edges(
    members: DataFrame,
    connect: ComponentFinder,
    scratch: Scratch,
    link_hot_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the links within groups.

    `members` must have `group`, `node`, the group's `size` and number of `blocks`, and any columns
    that `connect` needs. It is scanned twice if there are unmatched nodes. If given,
    `link_hot_groups` receives the members of all hot groups and returns their edges. The result
    reads from `scratch`.
    """
    hash_block = pmod(xxhash64("node"), "blocks")
    is_pivot = (col("blocks") > 1) & (
        pmod(xxhash64("node", "group"), "size") < _NUM_PIVOTS
    )
    block_ids = when(is_pivot, _index_range("blocks")).otherwise(array(hash_block))
    blocked_df = members.select(
        "*", is_pivot.alias("pivot"), explode(block_ids).alias("block")
    )
    assignments = scratch.materialize(_connect_blocks(blocked_df, connect))

    unmatched_df = assignments.filter("stray").select("group", "node")
    if unmatched_df.isEmpty():
        return _to_edges(assignments)
    edges = _to_edges(assignments)
    flagged_df = _marked(members.filter("blocks > 1"), unmatched_df.distinct(), scratch)
    is_hot = col("batches") > _MAX_UNMATCHED_BLOCKS
    if link_hot_groups and not flagged_df.filter(is_hot).isEmpty():
        edges = edges.union(link_hot_groups(flagged_df.filter(is_hot)))
        flagged_df = flagged_df.filter(~is_hot)
    return edges.union(
        _to_edges(_connect_blocks(_build_comparison_blocks(flagged_df), connect))
    )


def find_block_roots(block_ids: np.ndarray, is_linked: PairPredicate) -> np.ndarray:
    """Return each row's component root within its block, skipping pairs already connected.

    Use this to implement a `ComponentFinder` for any `PairPredicate`.
    """
    block_start = np.searchsorted(block_ids, block_ids)
    block_end = np.searchsorted(block_ids, block_ids, side="right")
    roots = np.arange(len(block_ids))
    pending = roots.copy()
    for offset in count(1):
        pending = pending[pending + offset < block_end[pending]]
        if not len(pending):
            return roots
        candidates = pending[roots[pending] != roots[pending + offset]]
        matched = candidates[is_linked(candidates, candidates + offset)]
        if len(matched):
            roots = union_sets(roots, matched, matched + offset)
            pending = pending[
                np.isin(
                    block_start[pending],
                    block_start[roots != block_start],
                    kind="table",
                )
            ]


def _to_edges(assignments: DataFrame) -> DataFrame:
    return assignments.filter("node <> root").selectExpr("root AS a", "node AS b")


def _marked(members: DataFrame, unmatched_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of groups that have unmatched nodes, with those nodes flagged as `stray`.

    Also adds the number of `batches` that the group's unmatched nodes fill, and the smallest of
    those nodes as `first_stray`.
    """
    unmatched_stats = unmatched_df.groupBy("group").agg(
        F.count("*").alias("strays"), F.min("node").alias("first_stray")
    )
    flagged_df = scratch.materialize(
        members.join(
            unmatched_df.withColumn("stray", lit(True)), ["group", "node"], "left"
        )
    )
    num_batches = ceil(col("strays") / col("size") * col("blocks"))
    flagged_df = salted_join(
        flagged_df, scratch.materialize(unmatched_stats), ["group"], spread_by=["node"]
    )
    return flagged_df.withColumn("batches", num_batches)


def _build_comparison_blocks(flagged_df: DataFrame) -> DataFrame:
    """Build one block per pairing of a group's unmatched-node batches with its member blocks."""
    hash_block, hash_batch = (
        pmod(xxhash64("node"), count_col) for count_col in ("blocks", "batches")
    )

    def tile_id(batch: Column, block: Column) -> Column:
        return batch * col("blocks") + block

    member_tiles = transform(
        _index_range("batches"), lambda batch: tile_id(batch, hash_block)
    )
    unmatched_tiles = transform(
        _index_range("blocks"), lambda block: tile_id(hash_batch, block)
    )
    tiles = when(col("stray"), array_union(member_tiles, unmatched_tiles)).otherwise(
        member_tiles
    )
    return flagged_df.withColumn("block", explode(tiles)).withColumns(
        {"pivot": lit(False), "blocks": lit(1)}
    )


def _index_range(column: str) -> Column:
    return sequence(lit(0), col(column) - 1)


def _connect_blocks(dealt: DataFrame, connect: ComponentFinder) -> DataFrame:
    partitioned_df = dealt.repartition("group", "block").sortWithinPartitions(
        "group", "block", "node"
    )
    return map_batches(
        partitioned_df, partial(_assign_components, connect=connect), _ASSIGNMENT_SCHEMA
    )


def _assign_components(batches: Batches, connect: ComponentFinder) -> Batches:
    for rows, block_ids in _rebatch_by_block(batches):
        roots = connect(rows, block_ids)
        is_split = rows["blocks"].to_numpy() > 1
        is_unmatched = is_split & ~np.isin(
            roots, roots[_find_anchor_rows(rows, block_ids, connect)]
        )
        nodes = rows["node"]
        columns = {
            "group": rows["group"],
            "node": nodes,
            "root": nodes.take(roots),
            "stray": is_unmatched,
        }
        yield pa.record_batch(columns).filter(
            is_unmatched | (roots != np.arange(len(roots)))
        )


def _find_anchor_rows(
    rows: pa.RecordBatch, block_ids: np.ndarray, connect: ComponentFinder
) -> np.ndarray:
    """For each block with pivots, return the first row of the largest pivot-only component.

    All blocks of a group have the same pivots, so they all select the same node.
    """
    pivots = np.flatnonzero(rows["pivot"].to_numpy(zero_copy_only=False))
    if not len(pivots):
        return pivots
    component_sizes = np.bincount(
        connect(rows.take(pivots), block_ids[pivots]), minlength=len(pivots)
    )
    ranked = pivots[np.lexsort((-component_sizes, block_ids[pivots]))]
    return ranked[np.unique(block_ids[ranked], return_index=True)[1]]


def _rebatch_by_block(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no block spans batches, and yield each with its block ids."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        keys = np.stack([rows["group"].to_numpy(), rows["block"].to_numpy()])
        block_ids = np.concatenate(
            [[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))]
        )
        last_block_start = int(np.searchsorted(block_ids, block_ids[-1]))
        if last_block_start:
            yield rows[:last_block_start], block_ids[:last_block_start]
        carryover = [rows[last_block_start:]]
    for rows in carryover:
        yield rows, np.zeros(len(rows), np.int64)
