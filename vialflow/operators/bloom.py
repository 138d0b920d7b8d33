"""A DataFrame-backed Bloom filter for dropping non-matching rows before a join's shuffle.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007). A key hashes to one block, a row
of eight 64-bit words, and sets one bit in each of up to eight of them. Building the filter is an
aggregation with a map-side combine, and probing it is a single broadcast join.

The filter uses 16 bits per key, for a false positive rate of about 1 in 1,100, until it reaches
the session's size limit. Beyond that it uses fewer bits per key and correspondingly fewer hashes:
the default 64 MB holds 33 million keys at that rate, 67 million at 2.3% and 134 million at 15%.
There are no false negatives. The broadcast table takes less than twice the size limit.
"""

from dataclasses import dataclass
from math import ceil, exp, lgamma, log
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BYTES_SETTING = "spark.vialflow.maxFilterBytes"
DEFAULT_MAX_BYTES = 64 << 20

# Small filters are cheap, so a minimum size gives small key sets more bits per key.
_BITS_PER_KEY, _LEAST_BITS = 16, 1 << 18

_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _BLOCK_WORDS * _WORD_BITS


@dataclass(frozen=True)
class FilterShape:
    """Bloom filter dimensions: the number of `blocks`, and of `hashes` (bits set) per key."""

    blocks: int
    hashes: int

    @classmethod
    def for_keys(
        cls, num_keys: int, max_bytes: int, bits_per_key: int | None = None
    ) -> Self:
        bits = (
            num_keys * bits_per_key
            if bits_per_key
            else max(num_keys * _BITS_PER_KEY, _LEAST_BITS)
        )
        blocks = max(1, min(ceil(bits / _BLOCK_BITS), 8 * max_bytes // _BLOCK_BITS))
        optimal_hashes = round(log(2) * blocks * _BLOCK_BITS / max(num_keys, 1))
        return cls(blocks, max(1, min(optimal_hashes, _BLOCK_WORDS)))

    @property
    def bytes(self) -> int:
        return self.blocks * _BLOCK_BITS // 8

    def false_positive_rate(self, num_keys: int) -> float:
        """Estimate the false positive rate, modelling keys per block as Poisson-distributed."""
        mean = num_keys / self.blocks
        if not mean:
            return 0.0
        margin = 10 * ceil(mean**0.5) + 10
        return sum(
            exp(block_keys * log(mean) - mean - lgamma(block_keys + 1))
            * (1 - (1 - self.hashes / _BLOCK_BITS) ** block_keys) ** self.hashes
            for block_keys in range(max(0, int(mean) - margin), int(mean) + margin)
        )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame of non-empty blocks. Built by `build_bloom_filter`."""

    shape: FilterShape
    _blocks: DataFrame

    def passed(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return every row whose key is in the filter, plus any false positives."""
        return self._probe(df, key_hash, "left_semi")

    def stopped(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows that the filter rejects, the exact complement of `passed`."""
        return self._probe(df, key_hash, "left_anti")

    def _probe(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        block, masks = _bit_positions_sql(self.shape, "_probe")
        bit_checks = [f"(~_word{word} & {mask}) = 0" for word, mask in enumerate(masks)]
        might_contain = expr(" AND ".join([f"_block = {block}", *bit_checks]))
        probe_df = df.withColumn("_probe", key_hash)
        return probe_df.join(broadcast(self._blocks), might_contain, how).drop("_probe")


def build_bloom_filter(
    keys_df: DataFrame, key_hash: Column, num_keys: int, bits_per_key: int | None = None
) -> BloomFilter:
    """Build a filter from the 64-bit `key_hash` of each row, sized for about `num_keys` keys."""
    max_bytes = int(
        keys_df.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))
    )
    shape = FilterShape.for_keys(num_keys, max_bytes, bits_per_key)
    block, masks = _bit_positions_sql(shape, "_key")
    word_aggs = [
        expr(f"bit_or({mask}) AS _word{word}") for word, mask in enumerate(masks)
    ]
    hashes = keys_df.select(key_hash.alias("_key"))
    return BloomFilter(
        shape, hashes.groupBy(expr(f"{block} AS _block")).agg(*word_aggs)
    )


def _bit_positions_sql(shape: FilterShape, key_hash: str) -> tuple[str, list[str]]:
    """Return SQL for a key's block index and for its bit mask in each word (0 if unused).

    A second hash supplies six bits per word for the bit position, and three to choose the first
    word that the key uses.
    """
    second_hash, masks = f"xxhash64({key_hash})", []
    for word in range(_BLOCK_WORDS):
        mask = f"shiftleft(1L, int(({second_hash} >> {6 * word}) & 63))"
        is_used = f"((({second_hash} >> 48) + {word}) & 7) < {shape.hashes}"
        masks.append(
            mask if shape.hashes == _BLOCK_WORDS else f"IF({is_used}, {mask}, 0L)"
        )
    return f"pmod({key_hash}, {shape.blocks}L)", masks
