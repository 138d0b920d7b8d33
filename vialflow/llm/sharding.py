"""Consistent sharding with a Maglev hashing lookup table (Eisenbud et al., 2016).

Keys are distributed almost exactly in proportion to shard weights, and adding or removing a shard
moves few keys between the others. Assigning a row takes one hash and one lookup, with no shuffle.
"""

import heapq
from collections.abc import Mapping, Sequence
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

DEFAULT_SLOTS = 65_537

# Limits the size of the broadcast table while still allowing 100 slots each for 100,000 shards.
MAX_SLOTS = 10_000_019

# Either a sequence of equally weighted shard names or a mapping from shard name to weight.
Shards = Sequence[str] | Mapping[str, float]


def build_lookup_table(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot.

    Each shard has its own probe sequence, with an offset and stride derived only from its name.
    `slots` must be prime so that every sequence visits all slots. Shards claim the next free slot
    in their sequence in weighted round-robin order.
    """
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be shards, and their weights must be positive")
    if not len(weights) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(f"slots must be a prime from {len(weights)} to {MAX_SLOTS}")

    heap = []
    for name, weight in weights.items():
        offset, stride = divmod(xxhash.xxh3_128_intdigest(name.encode()), 2**64)
        heapq.heappush(
            heap, (1 / weight, name, offset % slots, stride % (slots - 1) + 1)
        )
    table = [None] * slots
    for _ in range(slots):
        priority, name, slot, stride = heap[0]
        while table[slot] is not None:
            slot = (slot + stride) % slots
        table[slot] = name
        heapq.heapreplace(heap, (priority + 1 / weights[name], name, slot, stride))
    return table


def with_shard(
    df: DataFrame, shards: Shards, key: str = "doc_id", slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add `slot` and `shard` columns, replacing any existing columns with those names.

    Assignment depends only on the key, so rows with equal keys share a shard. Null is treated as a
    regular key, and empty input yields empty output. Keep `slots` fixed when changing the shards,
    or every key is remapped.
    """
    table = pa.table(
        {"slot": pa.array(range(slots)), "shard": build_lookup_table(shards, slots)}
    )
    slotted = df.withColumn("slot", pmod(xxhash64(key), lit(slots))).drop("shard")
    lookup = df.sparkSession.createDataFrame(table)
    sharded = slotted.join(broadcast(lookup), slotted["slot"] == lookup["slot"])
    return sharded.drop(lookup["slot"])


def write_shards(
    df: DataFrame,
    path: str,
    shards: Shards,
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write `df` as Parquet to a new `path`, with one partition directory per non-empty shard.

    Shards skewed by a hot key are written by multiple tasks. Returns the data read back from `path`.
    """
    sharded = with_shard(df, shards, key, slots)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _is_prime(number: int) -> bool:
    return number > 1 and all(number % factor for factor in range(2, isqrt(number) + 1))
