"""Passage-level deduplication by repeatedly doubling the length of repeated word windows.

A window can only be repeated if all the shorter windows it contains are. The search therefore starts
with all windows of a few words, and each level retains only the text segments whose windows are all
repeated, to be searched at twice the length. It stops when no segments remain or the requested
length is reached. Only the first level processes the full corpus.

At each level the segments are hash-partitioned into chunks. A chunk sends one query per distinct
window to the bucket determined by the window's hash. With more than `fan_out` chunks, queries are
routed through relay nodes that deduplicate them, so even a passage that makes up a third of the
corpus costs a task at most `fan_out` queries per window. Pruning levels use short hashes, whose
collisions only add a few false positives. The final level compares 128-bit hashes.

A task holds one chunk or one bucket and needs about 40 times the chunk size in memory. Texts are
never split across chunks, so a text larger than a chunk needs 40 times its own size.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from vialflow.functions.numbers import or_zero
from vialflow.llm.arrays import (
    flatten,
    hash_multipliers,
    sizes_to_offsets,
    splitmix64,
    to_binary,
)
from vialflow.llm.parcels import (
    HashPartitioner,
    unpack_records,
    factorize_keys,
    short_lived_shuffles,
    pack_records,
)
from vialflow.llm.relays import MAX_FAN_OUT, RelayNetwork
from vialflow.llm.words import split_words
from vialflow.operators.joins import (
    join_back,
    bloom_semi_join,
    bloom_anti_join,
    union_all,
)
from vialflow.storage import Scratch, materialize
from vialflow.workers import ship_package

CHUNK_BYTES = 3 << 20

# In ordinary text nearly all shorter windows are repeated, so a level for them would prune nothing.
_MIN_WINDOW_WORDS = 5

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SEGMENT_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, text string"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PAYLOAD_SCHEMA = "sender bigint, bucket bigint, parcel binary"

# Window query dtypes and response codes. A response of 0 means no other chunk has the window. Pruning
# queries include the half of the hash that determines the bucket only when a relay needs it.
_NARROWING = np.dtype([("hash", "<u4")])
_NARROWING_RELAYED = np.dtype([("hash", "<u8")])
_FINAL_QUERY_DTYPE = np.dtype(
    [("hash", "V16"), ("doc_id", "<i8"), ("text_hash", "<i8")]
)
_ELSEWHERE, _EARLIER = 1, 2


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 20,
    chunk_bytes: int = CHUNK_BYTES,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every sequence of `min_words` consecutive words that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller `doc_id`, or at a lower offset in the
    same document. Words are matched exactly, against the original input rather than the cleaned
    text. Each word is removed with its trailing whitespace; the rest of `text` and all other columns
    are preserved. Adds or replaces `n_words`, `n_removed` and `removed`, which lists the removed
    spans as half-open word offset ranges [`start`, `end`).

    Returns one row per input row. Null, empty and short texts are unchanged, and empty input yields
    empty output. Rows with the same id and text are treated as one document and get the same result.
    Null ids sort last, and different texts with the same id are ordered by hash.
    """
    levels = _iter_levels(
        documents, _window_lengths(min_words)[:-1], min_words, chunk_bytes, fan_out
    )
    with short_lived_shuffles(documents.sparkSession), closing(levels):
        # Longer windows cannot cover any additional words, so the search stops at `min_words`.
        candidates = next(segments for _, segments, is_last in levels if is_last)
        schema = f"doc_id bigint, text_hash bigint, removed {_SPANS_TYPE}"
        spans = _search(
            candidates,
            min_words,
            _FINAL_QUERY_DTYPE,
            _find_duplicate_spans,
            schema,
            chunk_bytes,
            fan_out,
        )
        spans = materialize(spans, "repeated-spans")

    removed = coalesce("removed", array().cast(_SPANS_TYPE))
    cleaned_text = arrow_udf(_remove_spans, "text string, n_words bigint")(
        "row.text", removed
    )
    n_removed = aggregate(
        removed, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    row = (
        col("row")
        .withField("text", col("cut.text"))
        .withField("n_words", col("cut.n_words"))
        .withField("n_removed", n_removed)
        .withField("removed", removed)
    )
    # Apply a Bloom filter so that only documents that may have a span are shuffled for the join.
    keyed = _select_with_document_key(documents, struct("*").alias("row"))
    joined = join_back(
        bloom_semi_join(keyed, _DOCUMENT_KEY, spans), spans, _DOCUMENT_KEY, "left"
    )
    cleaned = union_all(
        [joined, bloom_anti_join(keyed, _DOCUMENT_KEY, spans)]
    ).withColumn("cut", cleaned_text)
    return cleaned.select(row.alias("row")).select("row.*")


def longest_repeats(
    documents: DataFrame,
    min_words: int = 20,
    chunk_bytes: int = CHUNK_BYTES,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return each `doc_id` with its `longest_repeat`, for tuning the minimum passage length.

    `longest_repeat` is the largest length of the form `min_words` * 2**n at which a window of the
    document also occurs elsewhere, earlier or later, or 0 if there is none. Doubling continues until
    no repeated windows remain. Edge cases are handled as in `remove_repeated_passages`.
    """
    spark, level_results = documents.sparkSession, []
    lengths = chain(
        _window_lengths(min_words), (min_words << shift for shift in count(1))
    )
    with Scratch(spark, "repeat-lengths") as scratch, short_lived_shuffles(spark):
        for length, segments, _ in _iter_levels(
            documents, lengths, min_words, chunk_bytes, fan_out
        ):
            repeat_length = (
                lit(length if length >= min_words else 0).cast("bigint").alias("length")
            )
            level_results.append(
                scratch.materialize(segments.select(*_DOCUMENT_KEY, repeat_length))
            )
        longest = (
            union_all(level_results)
            .groupBy(_DOCUMENT_KEY)
            .agg(F.max("length").alias("longest_repeat"))
        )
        longest = materialize(longest, "longest-repeats")
    joined = join_back(
        _select_with_document_key(documents), longest, _DOCUMENT_KEY, "left"
    )
    return joined.select("doc_id", or_zero("longest_repeat").alias("longest_repeat"))


def _window_lengths(max_length: int) -> list[int]:
    """Return window lengths ending at `max_length`, each half the next one, rounded up."""
    if max_length < 1:
        raise ValueError("a passage has at least one word")
    half = ceil(max_length / 2)
    return (
        [*_window_lengths(half), max_length]
        if half >= _MIN_WINDOW_WORDS
        else [max_length]
    )


def _select_with_document_key(documents: DataFrame, *columns) -> DataFrame:
    text_hash = xxhash64("text").alias("text_hash")
    return documents.select(col("doc_id").cast("bigint"), text_hash, *columns)


def _iter_levels(
    documents: DataFrame,
    lengths: Iterable[int],
    min_words: int,
    chunk_bytes: int,
    fan_out: int,
) -> Iterator[tuple[int, DataFrame, bool]]:
    """Yield (window length, segments, is_last) per level, starting with the full texts at length 0.

    Each level's scratch data is discarded as soon as the next level is materialized.
    """
    spark = documents.sparkSession
    texts = _select_with_document_key(
        documents, lit(0).cast("bigint").alias("start"), "text"
    )
    texts = texts.filter("text <> ''")
    with ExitStack() as stack:
        scratch = stack.enter_context(Scratch(spark, "repeats"))
        duplicate_keys = scratch.materialize(
            texts.groupBy(_DOCUMENT_KEY).count().filter("count > 1")
        )
        unique, duplicates = (
            join_back(texts, duplicate_keys, _DOCUMENT_KEY, how)
            for how in ("anti", "semi")
        )
        length, segments = 0, unique.union(duplicates.distinct())
        for next_length in lengths:
            if segments.isEmpty():
                break
            yield length, segments, False
            query_dtype = _FINAL_QUERY_DTYPE if next_length >= min_words else _NARROWING
            prune = partial(_find_repeated_segments, min_words=min_words)
            repeated = _search(
                segments,
                next_length,
                query_dtype,
                prune,
                _SEGMENT_SCHEMA,
                chunk_bytes,
                fan_out,
            )
            previous_scratch, scratch = scratch, stack.enter_context(
                Scratch(spark, "repeats")
            )
            length, segments = next_length, scratch.materialize(repeated)
            previous_scratch.discard()
        yield length, segments, True


@dataclass(frozen=True)
class _Level:
    length: int
    record: np.dtype
    network: RelayNetwork


class _Windows:
    """The sliding word windows of a chunk, in corpus order regardless of input row order."""

    def __init__(self, chunk: pa.Table, level: _Level):
        self.length = level.length
        self.rows = chunk.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
        )
        self.words = words = split_words(
            self.rows["text"].combine_chunks(), fold_case=False
        )
        row_idx = np.repeat(np.arange(len(chunk), dtype=np.int32), words.counts)
        self.at = np.flatnonzero(
            np.arange(len(row_idx)) + level.length <= words.offsets[1:][row_idx]
        )
        self.row = row_idx[self.at]

        word_hashes = words.hashes()
        n_lanes = ceil(level.record["hash"].itemsize / 8)
        hashes = [
            _combine_window_hashes(word_hashes, level.length, m)
            for m in hash_multipliers(n_lanes, 0)
        ]
        hashes = np.stack([lane[self.at] for lane in hashes], axis=1)
        self.kind, self.is_first = factorize_keys(
            hashes.view(f"V{8 * n_lanes}").ravel()
        )
        self.hashes = hashes[self.is_first]
        self.route = level.network.route(self.hashes[:, 0], hop=0)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, word offset in the row and word count of each run of selected windows."""
        starts, row_idx = self.at[mask], self.row[mask]
        bounds = np.flatnonzero(np.diff(starts + row_idx, prepend=-2, append=-4) != 1)
        starts = starts[bounds[:-1]]
        row_idx = row_idx[bounds[:-1]]
        return (
            row_idx,
            starts - self.words.offsets[row_idx],
            np.diff(bounds) + self.length - 1,
        )


def _combine_window_hashes(
    hashes: np.ndarray, length: int, multiplier: np.uint64
) -> np.ndarray:
    """Hash the `length`-word window at each position by combining the hashes of its two halves."""
    if length == 1:
        return hashes
    half_hashes = _combine_window_hashes(hashes, ceil(length / 2), multiplier)
    return splitmix64(half_hashes * multiplier + np.roll(half_hashes, -(length // 2)))


def _search(
    stretches: DataFrame,
    length: int,
    record: np.dtype,
    conclude: Callable[[_Windows, np.ndarray], pa.Table],
    schema: str,
    chunk_bytes: int,
    fan_out: int,
) -> DataFrame:
    """Look up each chunk's distinct windows, then apply `conclude` to its windows and the responses."""
    spark = stretches.sparkSession
    ship_package(spark)
    total_bytes = stretches.agg(or_zero(F.sum(octet_length("text")))).first()[0]
    n_chunks = max(
        ceil(total_bytes / chunk_bytes),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    network = RelayNetwork.joining(n_chunks, fan_out)
    if record == _NARROWING and network.hops > 1:
        record = _NARROWING_RELAYED
    level = _Level(length, record, network)

    def finalize_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _Windows(chunk, level)
        return conclude(windows, windows.route.unpack(responses, np.uint8))

    chunk_id = pmod(xxhash64(*_DOCUMENT_KEY), lit(network.stations))
    chunks = stretches.withColumn("chunk", chunk_id).groupBy("chunk")
    responses = _answers(
        chunks.applyInArrow(
            lambda rows: _send_window_queries(rows, level), _PAYLOAD_SCHEMA
        ),
        level,
    )
    return chunks.cogroup(responses.groupBy("sender")).applyInArrow(
        finalize_chunk, schema
    )


def _answers(questions: DataFrame, level: _Level, hop: int = 1) -> DataFrame:
    """Return one response payload per query payload received after `hop` hops."""

    def resolve_queries(payloads: pa.Table) -> pa.Table:
        return _WindowQueries(payloads, level).answered()

    def forward_queries(payloads: pa.Table) -> pa.Table:
        partitioner, distinct = _WindowQueries(payloads, level).onward(hop)
        return level.network.send(payloads["bucket"][0].as_py(), partitioner, distinct)

    def relay_responses(payloads: pa.Table, responses: pa.Table) -> pa.Table:
        queries = _WindowQueries(payloads, level)
        partitioner, _ = queries.onward(hop)
        return queries.answered(partitioner.unpack(responses, np.uint8)[queries.kind])

    by_bucket = questions.groupBy("bucket")
    if hop == level.network.hops:
        return by_bucket.applyInArrow(resolve_queries, _PAYLOAD_SCHEMA)
    responses = _answers(
        by_bucket.applyInArrow(forward_queries, _PAYLOAD_SCHEMA), level, hop + 1
    )
    return by_bucket.cogroup(responses.groupBy("sender")).applyInArrow(
        relay_responses, _PAYLOAD_SCHEMA
    )


def _send_window_queries(chunk: pa.Table, level: _Level) -> pa.Table:
    windows = _Windows(chunk, level)
    queries = np.empty(len(windows.hashes), level.record)
    if level.record != _FINAL_QUERY_DTYPE:
        queries["hash"] = windows.hashes[:, 0]
    else:
        queries["hash"] = windows.hashes.view(level.record["hash"]).ravel()
        for name in _DOCUMENT_KEY:
            values = windows.rows[name].fill_null(np.iinfo(np.int64).max).to_numpy()
            queries[name] = values[windows.row[windows.is_first]]
    return level.network.send(chunk["chunk"][0].as_py(), windows.route, queries)


class _WindowQueries:
    """The window queries at one node, ordered deterministically regardless of payload arrival order."""

    def __init__(self, payloads: pa.Table, level: _Level):
        self._parcels = payloads.sort_by("sender")
        self._network = level.network
        queries, self._bounds = unpack_records(self._parcels, level.record)
        self._decides = level.record == _FINAL_QUERY_DTYPE
        self._order = (
            np.lexsort((queries["text_hash"], queries["doc_id"]))
            if self._decides
            else ...
        )
        self._asked = queries[self._order]
        self.kind, self._is_first = factorize_keys(self._asked["hash"])

    def onward(self, hop: int) -> tuple[HashPartitioner, np.ndarray]:
        """Return the next hop's partitioner and the deduplicated queries (the earliest per hash)."""
        distinct = self._asked[self._is_first]
        hashes = distinct.view(np.uint64)[:: distinct.itemsize // 8]
        return self._network.route(hashes, hop), distinct

    def answered(self, downstream_responses: np.ndarray | int = 0) -> pa.Table:
        """Report whether each window occurs in another chunk and, for final queries, whether earlier.

        `downstream_responses` holds the response from later hops for each query's hash.
        """
        is_shared = (np.bincount(self.kind) > 1)[self.kind]
        local_responses = np.where(
            ~self._is_first & self._decides, _EARLIER, is_shared * _ELSEWHERE
        )
        responses = np.empty(len(local_responses), np.uint8)
        responses[self._order] = np.maximum(local_responses, downstream_responses)
        addresses = self._parcels.select(["sender", "bucket"])
        return addresses.append_column("parcel", pack_records(responses, self._bounds))


def _find_repeated_segments(
    windows: _Windows, answers: np.ndarray, min_words: int
) -> pa.Table:
    """Return the segments of at least `min_words` words in which every window is repeated."""
    is_repeated = (answers >= _ELSEWHERE) | (np.bincount(windows.kind) > 1)
    row_idx, first_word, lengths = windows.runs(is_repeated[windows.kind])
    row_idx, first_word, lengths = (
        values[lengths >= min_words] for values in (row_idx, first_word, lengths)
    )
    words = windows.words
    offsets = sizes_to_offsets(lengths)
    word_idx = np.arange(offsets[-1]) + np.repeat(
        words.offsets[row_idx] + first_word - offsets[:-1], lengths
    )
    segments = pa.LargeListArray.from_arrays(
        offsets, words.vocabulary.take(words.codes[word_idx])
    )
    return (
        windows.rows.select(_DOCUMENT_KEY)
        .take(row_idx)
        .append_column(
            "start", pa.array(windows.rows["start"].to_numpy()[row_idx] + first_word)
        )
        .append_column("text", pc.binary_join(segments, " "))
    )


def _find_duplicate_spans(windows: _Windows, answers: np.ndarray) -> pa.Table:
    """Return the merged spans of windows with an earlier occurrence, one row per affected document."""
    row_idx, first_word, lengths = windows.runs(
        ~windows.is_first | (answers == _EARLIER)[windows.kind]
    )
    documents = windows.rows.select(_DOCUMENT_KEY).take(row_idx)
    start = windows.rows["start"].to_numpy()[row_idx] + first_word
    end = start + lengths
    keys = [
        documents[name].fill_null(np.iinfo(np.int64).max).to_numpy()
        for name in _DOCUMENT_KEY
    ]
    _, is_new_document = factorize_keys(np.stack(keys, axis=1).view("V16").ravel())
    is_new_span = is_new_document | (start > np.roll(end, 1))
    spans = pa.StructArray.from_arrays(
        [start[is_new_span], end[np.roll(is_new_span, -1)]], ["start", "end"]
    )
    offsets = np.flatnonzero(np.append(is_new_document[is_new_span], True)).astype(
        np.int32
    )
    removed = pa.ListArray.from_arrays(offsets, spans)
    return documents.filter(is_new_document).append_column("removed", removed)


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Remove sorted, disjoint word spans from each text; return the result and original word count."""
    text_bytes, offsets = flatten(texts)
    is_space = (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))
    follows_space = np.append(True, is_space)
    follows_space[offsets] = True
    word_starts = np.flatnonzero(follows_space & np.append(~is_space, True))
    first_word = np.searchsorted(word_starts, offsets)

    row_idx = np.repeat(np.arange(len(texts)), removed.value_lengths().to_numpy())
    start, end = (
        first_word[row_idx] + word_idx.to_numpy()
        for word_idx in removed.flatten().flatten()
    )
    start = word_starts[start]
    end = np.minimum(word_starts[end], offsets[row_idx + 1])
    run_lengths = np.diff(
        np.stack([start, end], axis=1).ravel(), prepend=0, append=len(text_bytes)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    bytes_removed = sizes_to_offsets(end - start)[
        np.searchsorted(row_idx, np.arange(len(offsets)))
    ]
    cleaned = to_binary(text_bytes[keep_mask], offsets - bytes_removed).view(
        pa.string()
    )
    columns = [
        pc.if_else(texts.is_valid(), cleaned, None),
        pa.array(np.diff(first_word)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words"])
