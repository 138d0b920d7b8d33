"""Hard negative mining for contrastive training, using slot-decomposed top-k selection.

Each positive of an anchor defines a window of eligible negative scores below its own score, and an
anchor's windows overlap. Their upper limits split the score range into disjoint slots: the top
positive's slot extends from its upper limit down to the second positive's, and so on. Each task
keeps only the top k negatives per slot, as does the merge across tasks. A window's top k are then
read from its own slot and the lower slots, in descending score order.

Only a few rows per anchor and block are shuffled, regardless of how many negatives fall in the
windows. Within a task, a full slot raises the score threshold for later rows, so most scores are
pruned with a single comparison.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from vialflow.functions.nulls import all_not_null
from vialflow.functions.numbers import floor_div
from vialflow.llm.vectors import (
    compute_vector_stats,
    is_finite,
    to_padded_matrix,
    quantize,
)
from vialflow.operators.tiles import TileSide, map_tiles
from vialflow.storage import Scratch, materialize
from vialflow.workers import Batches

# Dimensions (anchors by rows) of the score matrix that a task holds in memory.
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 256, 1024

# Small tables are split into blocks down to this size so that every core gets one.
_MIN_BLOCK_VALUES = 1 << 19

_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31}

# Integer products and sums below this limit are exact in double precision.
_FLOAT64_EXACT_INT_LIMIT = 2**53

_CANDIDATE_SCHEMA = "anchor_id bigint, slot int, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Parameters for hard negative mining.

    Each anchor gets its top `positives` positives. Each positive gets the top `negatives` negatives
    that score between `lowest` and `highest` times its own score, inclusive. Vector components are
    quantized by multiplying by `scale` and rounding down. Each task compares two blocks of up to
    about `block_values` components.
    """

    positives: int = 5
    negatives: int = 3
    lowest: Fraction = Fraction(50, 100)
    highest: Fraction = Fraction(95, 100)
    scale: int = 256
    block_values: int = 1 << 22


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets.

    A positive shares the anchor's `label`; a hard negative has a different label and scores close
    below the positive. A row's score is the inner product of its `embedding` with the anchor's.
    Every anchor is scored against every row, and rows are ranked by descending score with ties
    broken by the smaller `vec_id`.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`. A positive with an empty window, such as one that scores below zero, produces
    no rows. Empty input produces empty output.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows
    are deduplicated by id, keeping the smallest (label, vector). Shorter vectors are zero-padded,
    and other columns are ignored. Raises `ValueError` if the vectors are too large to guarantee
    exact scores.
    """
    valid_df = embeddings.filter(all_not_null("vec_id", "label") & is_finite())
    row = struct(
        "label", quantize(config.scale).alias("vector"), is_anchor.alias("is_anchor")
    )
    deduped_df = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(row)
    )
    with Scratch(embeddings.sparkSession, "hard-negatives") as scratch:
        rows = scratch.materialize(
            deduped_df.toDF("vec_id", "row").select("vec_id", "row.*")
        )
        row_count, width, max_abs = compute_vector_stats(rows)
        if width * max_abs**2 >= _FLOAT64_EXACT_INT_LIMIT:
            raise ValueError(
                f"the vectors are too large to be scored at scale {config.scale}"
            )

        # Vectors are replicated for each block of the other side, so use the narrowest integer type
        # to minimize shuffle size.
        element_type = next(
            dtype for dtype, bits in _INTEGER_BITS.items() if max_abs < 2**bits
        )
        rows = rows.withColumn("vector", col("vector").cast(f"array<{element_type}>"))
        parallelism = embeddings.sparkSession.sparkContext.defaultParallelism

        def make_tile_side(df: DataFrame, num_rows: int) -> TileSide:
            min_blocks = min(parallelism, ceil(num_rows * width / _MIN_BLOCK_VALUES))
            num_blocks = max(
                1, min_blocks, ceil(num_rows * width / config.block_values)
            )
            return TileSide(df, ["vec_id"], num_blocks)

        def top_k_per_slot(anchors: DataFrame, k: int, alike: bool) -> DataFrame:
            tile_fn = partial(_block_top_k, k=k, alike=alike, width=width)
            candidates = map_tiles(
                make_tile_side(anchors, anchors.count()),
                make_tile_side(rows, row_count),
                tile_fn,
                _CANDIDATE_SCHEMA,
            )
            rank_window = Window.partitionBy("anchor_id", "slot").orderBy(
                desc("score"), "vec_id"
            )
            ranked = candidates.withColumn("rank", row_number().over(rank_window))
            top_k = sort_array(collect_list(struct("slot", "rank", "vec_id", "score")))
            return (
                ranked.filter(col("rank") <= k)
                .groupBy("anchor_id")
                .agg(top_k.alias("best"))
            )

        anchors = scratch.materialize(rows.filter("is_anchor"))
        single_slot_anchors = anchors.withColumn(
            "limits", lit([_FLOAT64_EXACT_INT_LIMIT, -_FLOAT64_EXACT_INT_LIMIT])
        )
        positives = top_k_per_slot(single_slot_anchors, config.positives, alike=True)
        positives = positives.toDF("vec_id", "positives")
        anchors = scratch.materialize(
            _with_score_limits(anchors.join(positives, "vec_id"), config)
        )
        negatives = top_k_per_slot(
            anchors.drop("positives"), config.negatives, alike=False
        )
        anchor_positives = anchors.select(col("vec_id").alias("anchor_id"), "positives")
        return materialize(
            _merge_slot_suffixes(anchor_positives.join(negatives, "anchor_id"), config),
            "triples",
        )


def _with_score_limits(anchors: DataFrame, config: MiningConfig) -> DataFrame:
    """Add a `limits` column, where slot `n` covers `limits[n + 1] < score <= limits[n]`."""
    scores = col("positives.score")
    upper_limits = transform(
        scores, lambda score: _scale_and_floor(score, config.highest)
    )
    exclusive_lower_limit = _lower_limit(array_min(scores), config) - 1
    return anchors.withColumn(
        "limits", array_append(upper_limits, exclusive_lower_limit)
    )


def _merge_slot_suffixes(anchors: DataFrame, config: MiningConfig) -> DataFrame:
    """Select each positive's negatives from the `best` candidates in its own and later slots."""
    lower_limit = _lower_limit(col("positive.score"), config)
    suffix = F.filter(
        "best",
        lambda candidate: (candidate.slot >= col("slot"))
        & (candidate.score >= lower_limit),
    )
    top_negatives = posexplode(F.slice(suffix, 1, config.negatives)).alias(
        "place", "negative"
    )
    return (
        anchors.select(
            "anchor_id", "best", posexplode("positives").alias("slot", "positive")
        )
        .select("anchor_id", "positive", top_negatives)
        .select(
            "anchor_id",
            col("positive.vec_id").alias("positive_id"),
            (col("place") + 1).alias("rank"),
            col("negative.vec_id").alias("negative_id"),
            col("positive.score").alias("positive_score"),
            col("negative.score").alias("negative_score"),
        )
    )


def _lower_limit(score: Column, config: MiningConfig) -> Column:
    return -_scale_and_floor(-score, config.lowest)


def _scale_and_floor(score: Column, share: Fraction) -> Column:
    return floor_div(score * share.numerator, share.denominator)


def _block_top_k(
    anchors: pa.Table, rows: pa.Table, k: int, alike: bool, width: int
) -> Batches:
    """Yield this block's top `k` rows for each anchor and slot, excluding the anchor itself.

    Candidates must share the anchor's label if `alike` is true, and have a different one otherwise.
    """
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    vectors = to_padded_matrix(rows["vector"].combine_chunks(), width, np.float64)
    for batch in filter(len, anchors.to_batches(_ANCHORS_AT_ONCE)):
        anchor_ids = batch["vec_id"].to_numpy()
        anchor_labels = batch["label"].to_numpy(zero_copy_only=False)
        anchor_vectors = to_padded_matrix(batch["vector"], width, np.float64)
        top_k = _SlotTopK(batch["limits"], k)
        for start in range(0, len(rows), _ROWS_AT_ONCE):
            scores = anchor_vectors @ vectors[start : start + _ROWS_AT_ONCE].T
            flat_idx = np.flatnonzero(scores > top_k.lowest_bars())
            anchor_idx = flat_idx // scores.shape[1]
            row_idx = flat_idx % scores.shape[1] + start
            is_eligible = ((anchor_labels[anchor_idx] == labels[row_idx]) == alike) & (
                anchor_ids[anchor_idx] != ids[row_idx]
            )
            top_k.offer(
                anchor_idx[is_eligible],
                ids[row_idx[is_eligible]],
                scores.take(flat_idx[is_eligible]),
            )
        anchor_idx, slot, vec_id, score = top_k.best()
        columns = {
            "anchor_id": anchor_ids[anchor_idx],
            "slot": slot,
            "vec_id": vec_id,
            "score": score,
        }
        yield pa.record_batch(columns)


class _SlotTopK:
    """Running top `k` rows per slot for a batch of anchors. Rows must be offered in id order.

    A slot's threshold (`_bars`) is its lower limit until the slot is full, and its lowest retained
    score after that.
    """

    def __init__(self, limits: pa.Array, k: int):
        lengths = limits.value_lengths().to_numpy()[:, None]
        padded = to_padded_matrix(limits, lengths.max(), np.float64)
        padded[np.arange(lengths.max()) >= lengths] = np.inf
        self._limits = np.minimum.accumulate(padded, axis=1)
        self._k = k
        upper = self._limits[:, :-1]
        lower = self._limits[:, 1:]
        self._bars = np.where(lower < upper, lower, np.inf)
        self._held = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def lowest_bars(self) -> np.ndarray:
        """Return each anchor's minimum threshold, which a row must exceed to enter any slot."""
        return self._bars.min(axis=1, keepdims=True)

    def offer(
        self, anchor_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray
    ) -> None:
        slot = (score[:, None] <= self._limits[anchor_idx]).sum(axis=1) - 1
        flat_slot = anchor_idx * self._bars.shape[1] + slot
        is_accepted = (slot >= 0) & (score > self._bars.take(flat_slot))
        if not is_accepted.any():
            return
        accepted = flat_slot[is_accepted], vec_id[is_accepted], score[is_accepted]
        flat_slot, vec_id, score = map(np.concatenate, zip(self._held, accepted))
        # The sort is stable, so ties on score are broken by the smaller id.
        order = np.lexsort((-score, flat_slot))
        rank = np.arange(len(order)) - np.searchsorted(
            flat_slot[order], flat_slot[order]
        )
        top_k_idx = order[rank < self._k]
        kth_idx = order[rank == self._k - 1]
        self._held = flat_slot[top_k_idx], vec_id[top_k_idx], score[top_k_idx]
        self._bars.put(flat_slot[kth_idx], score[kth_idx])

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor index, slot, id and score of each retained row."""
        flat_slot, vec_id, score = self._held
        return (
            *np.divmod(flat_slot, self._bars.shape[1]),
            vec_id,
            score.astype(np.int64),
        )
