"""Word shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa

from vialflow.llm.arrays import hash_multipliers, sizes_to_offsets, splitmix64
from vialflow.llm.words import split_words

# A signature keeps eight bits of each minimum hash, so each symbol is one byte.
SYMBOL_DTYPE = np.uint8

_PLACE_SEED, _PERMUTATION_SEED = 1, 2


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, with offsets.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    hashes = words.hashes()
    words_remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(
        len(hashes)
    )
    shingles = np.zeros_like(hashes)
    for position, multiplier in enumerate(hash_multipliers(width, _PLACE_SEED)):
        shifted = hashes[position:] * multiplier
        shingles[: len(shifted)] += shifted * (
            words_remaining[: len(shifted)] > position
        )
    is_shingle = words_remaining >= width
    is_shingle[words.starts] = True
    shingles = splitmix64(shingles[is_shingle])
    offsets = sizes_to_offsets(is_shingle)[words.offsets]

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[offsets < len(shingles)]] = True
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_symbols: int
) -> np.ndarray:
    """Return a signature of `num_symbols` bytes for each shingle set, one per row.

    Two signatures match at a given position with probability close to the Jaccard similarity of
    their sets. The signature of an empty set is meaningless.
    """
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    min_hashes = np.zeros((len(is_nonempty), num_symbols), np.uint64)
    for position, multiplier in enumerate(
        hash_multipliers(num_symbols, _PERMUTATION_SEED).astype(np.uint32)
    ):
        np.multiply(values, multiplier, out=permuted)
        min_hashes[is_nonempty, position] = np.minimum.reduceat(permuted, starts)
    return splitmix64(min_hashes).astype(SYMBOL_DTYPE)


def hamming_distance_bound(
    similarity: float, num_symbols: int, false_negative_rate: float
) -> int:
    """Return the smallest Hamming distance that the signatures of two sets with the given Jaccard
    `similarity` exceed with probability at most `false_negative_rate`.
    """
    tail_probability = 0.0
    for distance in range(num_symbols, 0, -1):
        num_matches = num_symbols - distance
        tail_probability += (
            comb(num_symbols, distance)
            * (1 - similarity) ** distance
            * similarity**num_matches
        )
        if tail_probability > false_negative_rate:
            return distance
    return 0
