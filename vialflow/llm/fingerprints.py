"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Plain MinHash treats a text as a set, so it ignores repetition and reordering. Order MinHash tags
each k-mer with its occurrence number. Each fingerprint slot then hashes the few lowest-ranked
k-mers under one permutation, in the order they appear in the text. The probability that a slot
matches therefore decreases as the edit distance grows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    lit,
    regexp_extract_all,
    zip_with,
)

from vialflow.llm.arrays import hash_multipliers, splitmix64, make_text_udf

_SLOT_DIGITS = 8
_PLACE_SEED = 3
_PERMUTATION_SEED = 4
_TUPLE_SEED = 5

# Sentinel that pads both ends of a text: one past the maximum Unicode code point.
_PADDING_CODE_POINT = 0x110000

# Caps the size of the rank matrix; long texts are processed a few slots at a time.
_MAX_MATRIX_ELEMENTS = 1 << 18


@dataclass(frozen=True)
class SketchConfig:
    """Sketch dimensions: `slots` tuples of `tuple_size` k-mers, each `kmer_length` code points."""

    kmer_length: int = 8
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self):
        if not 0 < self.tuple_size <= self.kmer_length + 1:
            raise ValueError("a tuple needs from 1 to kmer_length + 1 k-mers")


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    sketch: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Add a hex-encoded fingerprint of each full text as `output_col`, replacing it if it exists.

    The fingerprint depends only on the text, and null is treated as the empty string. There is no
    shuffle, duplicate rows are preserved, and empty input produces empty output.
    """
    fingerprint_udf = make_text_udf(
        df.sparkSession, partial(_compute_fingerprints, sketch=sketch), "string"
    )
    return df.withColumn(output_col, fingerprint_udf(text_col))


def fingerprint_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints, or null if either is null.

    Both fingerprints must have been computed with the same `SketchConfig`.
    """
    slots = [
        regexp_extract_all(fingerprint, lit(f".{{{_SLOT_DIGITS}}}"), 0)
        for fingerprint in (a, b)
    ]
    matches = array_remove(zip_with(*slots, lambda x, y: x == y), False)
    return array_size(matches) / array_size(slots[0])


def _compute_fingerprints(texts: pa.Array, sketch: SketchConfig) -> pa.Array:
    places = hash_multipliers(sketch.kmer_length, _PLACE_SEED).astype(np.uint32)
    permutations = hash_multipliers(sketch.slots, _PERMUTATION_SEED).astype(np.uint32)
    tuples = np.empty((len(texts), sketch.slots, sketch.tuple_size), np.uint64)
    for row, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        kmers, positions, occurrence_hashes = _hash_kmer_occurrences(
            text.decode(errors="replace"), places
        )
        step = max(1, _MAX_MATRIX_ELEMENTS // len(kmers))
        for slot in range(0, sketch.slots, step):
            top_k = _top_k_per_permutation(
                occurrence_hashes, permutations[slot : slot + step], sketch.tuple_size
            )
            tuples[row, slot : slot + step] = kmers[np.sort(positions[top_k])]
    hashes = splitmix64(
        tuples @ hash_multipliers(sketch.tuple_size, _TUPLE_SEED)
    ).astype(">u4")
    return pa.array([slots.tobytes().hex() for slots in hashes], pa.string())


def _hash_kmer_occurrences(
    text: str, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the k-mers of the padded text, using `places` as the per-position multipliers.

    Returns the k-mer hashes in text order, their positions sorted by k-mer hash, and a hash of
    (k-mer, occurrence number) for each of those positions.
    """
    code_points = np.full(len(text) + 2 * len(places), _PADDING_CODE_POINT, np.uint32)
    code_points[len(places) : -len(places)] = np.frombuffer(
        text.encode("utf-32-le"), "<u4"
    )
    num_kmers = len(code_points) - len(places) + 1
    kmers = np.zeros(num_kmers, np.uint32)
    for offset, multiplier in enumerate(places):
        kmers += code_points[offset : offset + num_kmers] * multiplier

    index = np.arange(num_kmers, dtype=np.uint64)
    sorted_keys = np.sort(kmers.astype(np.uint64) << 32 | index)
    positions = sorted_keys & 0xFFFFFFFF
    sorted_keys -= positions
    run_start = index.copy()
    run_start[1:] *= sorted_keys[1:] != sorted_keys[:-1]
    occurrence = index - np.maximum.accumulate(run_start)
    return kmers, positions, splitmix64(sorted_keys | occurrence).astype(np.uint32)


def _top_k_per_permutation(
    hashes: np.ndarray, permutations: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` lowest-ranked hashes under each permutation."""
    ranks = np.multiply.outer(permutations, hashes)
    top_k = np.empty((len(permutations), k), np.intp)
    for i in range(k):
        top_k[:, i] = ranks.argmin(axis=1)
        ranks[np.arange(len(permutations)), top_k[:, i]] = np.iinfo(np.uint32).max
    return top_k
