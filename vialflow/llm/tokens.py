"""Encode texts as token ids, without truncation, using a `tokenizers` library definition file."""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vialflow.llm.arrays import flatten, sizes_to_offsets, to_binary
from vialflow.llm.words import hash_strings
from vialflow.workers import release_memory

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The element type of every binary `ids` column.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Encodes texts into one flat array of token ids, plus each text's offsets into it.
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Per-worker cache limits on the number of fragments and the size of each: about 20 MB in total.
_REMEMBERED_FRAGMENTS = 400_000
_MAX_CACHED_FRAGMENT_BYTES = 32

_FRAGMENTS_PER_CALL = 64

# UTF-8 lead bytes of whitespace characters that are not in `string.whitespace`.
_OTHER_WHITESPACE_LEAD_BYTES = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


class TokenizerFile:
    """A tokenizer definition that is read once on the driver and broadcast to the executors.

    `path` defaults to `DEFAULT_TOKENIZER` in the directory set by `TOKENIZER_DIR`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        )
        self._definition = spark.sparkContext.broadcast(
            file.read_text(encoding="utf-8")
        )

    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self._definition.value).get_vocab().values())

    def encoder(self, end_id: int) -> EncodeFn:
        """Return an encoder for tasks. It appends `end_id` to each text, but no other special token."""
        definition = self._definition

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, offsets = _get_worker_encoder(definition.value).encode(texts)
            return np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

        return encode


class FragmentEncoder:
    """Produces the same ids as the library while tokenizing each distinct word only once.

    A byte-level BPE tokenizer never merges across matches of its pre-tokenizer regex. Texts are
    therefore split at guaranteed match boundaries, and each distinct fragment is encoded once and
    cached. For any other type of tokenizer, each text is a single fragment.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _FragmentCache()

        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._can_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(map(_may_span_fragments, added_tokens))
        )
        added_lead_bytes = bytes(token["content"].encode()[0] for token in added_tokens)
        self._space = _byte_mask(string.whitespace.encode())
        self._solid = ~(
            self._space | _byte_mask(_OTHER_WHITESPACE_LEAD_BYTES + added_lead_bytes)
        )
        self._letter = _byte_mask(string.ascii_letters.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._can_cut:
            is_boundary[self._certain_cuts(data, is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary(data, boundaries).dictionary_encode()
        encoded = self._look_up(fragments.dictionary)
        ids, id_offsets = flatten(encoded.take(fragments.indices), TOKEN_ID_DTYPE)
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _certain_cuts(
        self, data: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        """Find positions that are pre-tokenizer match boundaries regardless of the remaining text.

        The last whitespace character before a word starts a match, and is a complete match unless
        it is a space. A period or comma after a letter also starts a match.
        """
        spaces = np.flatnonzero(data[:-1] <= ord(" "))
        spaces = spaces[self._space[data[spaces]] & ~is_text_boundary[spaces + 1]]
        last_spaces = spaces[self._solid[data[spaces + 1]]]
        line_starts = last_spaces[data[last_spaces] != ord(" ")] + 1
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        return np.concatenate(
            [last_spaces, line_starts, punctuation[self._letter[data[punctuation - 1]]]]
        )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        hashes = hash_strings(fragments)
        encoded = self._known.ids_of(fragments, hashes)
        if not encoded.null_count:
            return encoded
        is_miss = encoded.is_null()
        uncached = fragments.filter(is_miss)
        ids = self._tokenize(uncached)
        self._known.add(uncached, hashes[is_miss.to_numpy(zero_copy_only=False)], ids)
        return pc.replace_with_mask(encoded, is_miss, ids)

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        """Tokenize each fragment independently, batching several fragments per library call."""
        ids, counts = [], []
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments.slice(start, _FRAGMENTS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            texts = [fragment.decode(errors="replace") for fragment in batch]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
            )
        offsets = sizes_to_offsets(np.concatenate(counts))
        return to_binary(np.concatenate(ids), offsets).cast(pa.large_binary())


class _FragmentCache:
    """Caches the ids of short fragments in flat arrays, which are far smaller than Python objects.

    A lookup finds a row by hash and then compares the bytes, so a hash collision is a cache miss.
    """

    def __init__(self):
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_binary())
        self._sorted_hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self._rows)

    def ids_of(self, fragments: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Return the cached ids of each fragment, or null on a cache miss."""
        if not len(self):
            return pa.nulls(len(fragments), self._ids.type)
        # Search in ascending order for CPU cache locality.
        order = np.argsort(hashes)
        rows = np.empty(len(hashes), np.int32)
        rows[order] = self._rows[
            np.searchsorted(self._sorted_hashes[:-1], hashes[order])
        ]
        is_hit = pc.equal(self._fragments.take(rows), fragments)
        return self._ids.take(pc.if_else(is_hit, rows, None))

    def add(self, fragments: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Cache short fragments until full. Frequent ones appear early, so no eviction is needed."""
        is_short = pc.binary_length(fragments).to_numpy() <= _MAX_CACHED_FRAGMENT_BYTES
        to_cache = np.flatnonzero(is_short)[: _REMEMBERED_FRAGMENTS - len(self)]
        if not len(to_cache):
            return
        to_cache = to_cache[np.argsort(hashes[to_cache])]
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[to_cache])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, hashes[to_cache]
        )
        self._rows = np.insert(
            self._rows, insert_positions, len(self) + np.arange(len(to_cache))
        )
        self._fragments = pa.concat_arrays([self._fragments, fragments.take(to_cache)])
        self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])
        release_memory()


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> FragmentEncoder:
    return FragmentEncoder(definition)


def _may_span_fragments(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return is_context_sensitive or not set(token["content"]).isdisjoint(
        string.whitespace + ".,"
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
