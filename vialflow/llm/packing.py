"""Pack tokenised documents into fixed-capacity training sequences.

The three steps are `split_into_pieces`, `pack_pieces` and `assemble_sequences`. Token ids are
carried in a binary `ids` column; drop it before packing if only the layout is needed.
"""

from collections import Counter
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from vialflow.functions.numbers import truncating_div
from vialflow.llm.arrays import sizes_to_offsets, slice_text_batches, to_binary
from vialflow.llm.packing_plan import PackingPattern, plan_sequences
from vialflow.llm.tokens import EncodeFn, TokenizerFile
from vialflow.operators.ranks import with_rows_before
from vialflow.operators.skew import get_group_row_limit
from vialflow.storage import materialize
from vialflow.workers import Batches, map_batches

DEFAULT_CAPACITY = 2048

# Approximate maximum number of tokens per salted partition when ranking equal-length pieces.
_TOKENS_PER_SALT = 1 << 20


def split_into_pieces(
    documents: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each full text, append `end_id`, and split only those longer than `capacity`.

    Every piece of a document except the first is full. Returns `doc_id`, `piece` (from 0), `start`
    (token offset in the document), `length`, `ids` (little-endian unsigned 32-bit integers) and
    `ids_crc32`. A null or empty text yields one piece containing only the end id. Other columns are
    ignored, rows with duplicate or null ids are packed normally, and empty input produces empty
    output in all three steps.
    """
    encode = TokenizerFile(documents.sparkSession, tokenizer_path).encoder(end_id)
    pieces = map_batches(
        documents.select(col("doc_id").cast("bigint"), "text"),
        partial(_tokenize_and_split, encode=encode, capacity=capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_pieces(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, overwriting those columns.

    Only the `length` histogram (at most `capacity` rows) is collected, and the result of
    `plan_sequences` maps it to a few slot ranges per length. Equal-length pieces are
    interchangeable, so each gets a slot by its rank within its length. Pieces are shuffled once.
    """
    spark = pieces.sparkSession
    staged_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            "length",
            monotonically_increasing_id().alias("row"),
        ),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    rank_ranges = _build_rank_ranges(spark, plan_sequences(histogram, capacity))
    slot_idx = col("rank") - col("first_rank")
    join_condition = (col("length") == col("run_length")) & slot_idx.between(
        0, col("places") - 1
    )
    return (
        _rank_within_length(staged_pieces, histogram)
        .join(broadcast(rank_ranges), join_condition)
        .select(
            "piece.*",
            (col("first_sequence") + truncating_div(slot_idx, col("abreast"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot_idx % col("abreast") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, `n_tokens` and `pieces` metadata.

    Training needs the piece boundaries to mask attention across documents. Group size is bounded
    by the sequence capacity.
    """
    metadata_cols = ["offset", "length", "doc_id", "piece"]
    sorted_pieces = sort_array(collect_list(struct(*metadata_cols, "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _tokenize_and_split(batches: Batches, encode: EncodeFn, capacity: int) -> Batches:
    for batch in slice_text_batches(batches):
        ids, offsets = encode(batch["text"])
        token_counts = np.diff(offsets)
        piece_counts = (token_counts - 1) // capacity + 1
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
        end = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": to_binary(ids, sizes_to_offsets(length)),
            }
        )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew."""
    spark = pieces.sparkSession
    row_limit = get_group_row_limit(spark)
    salt_counts = _create_integer_df(
        spark,
        [
            (n, ceil(count / min(row_limit, _TOKENS_PER_SALT / n)))
            for n, count in histogram.items()
        ],
        ["length", "lanes"],
    )
    salted = pieces.join(broadcast(salt_counts), "length")
    salted = salted.withColumn("lane", pmod(xxhash64("row"), "lanes"))
    partition_sizes = salted.groupBy("length", "lane").agg(F.count("*").alias("rows"))
    local_rank = row_number().over(Window.partitionBy("length", "lane").orderBy("row"))
    return (
        salted.withColumn("in_lane", local_rank)
        .join(with_rows_before(partition_sizes, ["length"], "lane"), ["length", "lane"])
        .select(
            "piece", "length", (col("rows_before") + col("in_lane") - 1).alias("rank")
        )
    )


def _build_rank_ranges(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Return the rank range for each pattern and length; `abreast` is its pieces per sequence."""
    ranges, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in sorted(pattern.lengths.items(), reverse=True):
            n_slots = per_sequence * pattern.sequences
            ranges.append(
                (length, next_rank[length], n_slots, per_sequence, sequence_id, offset)
            )
            next_rank[length] += n_slots
            offset += length * per_sequence
        sequence_id += pattern.sequences
    column_names = [
        "run_length",
        "first_rank",
        "places",
        "abreast",
        "first_sequence",
        "first_offset",
    ]
    return _create_integer_df(spark, ranges, column_names)


def _create_integer_df(
    spark: SparkSession, rows: list[tuple], column_names: list[str]
) -> DataFrame:
    """Create a DataFrame via Arrow; a list would start a second Python worker pool per executor."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
