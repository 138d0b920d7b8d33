"""Materialize a small subset of bookings and prune the large tables to the rows it joins to."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from vialflow.operators.bloom import BloomFilter, build_bloom_filter
from vialflow.operators.heavy_hitters import (
    MAX_OBSERVED_TASKS,
    HotValues,
    heavy_hitters,
)
from vialflow.operators.skew import get_group_row_limit
from vialflow.plans.bookings import TEST_ROW_SOURCES
from vialflow.plans.links import SkewedKeysByTable, _NARROW_ROWS_FACTOR
from vialflow.sources.schemas import LARGE_DIMENSIONS
from vialflow.sources.tables import Tables
from vialflow.storage import materialize


@dataclass(frozen=True)
class StoredWindow:
    """Materialized `bookings`, their skewed join keys (`hot`), and pruned `tables`.

    Pruning is approximate, so the tables may still contain rows that match no booking.
    """

    bookings: DataFrame
    hot: SkewedKeysByTable
    tables: Tables


def store_window(bookings: DataFrame, tables: Tables) -> StoredWindow:
    """Materialize the bookings and collect the statistics for join planning in the same pass.

    The write observes skewed join keys and distinct key counts (both from sketches), and the range
    of booking ids. Ids increase over time, so that range usually skips most test row files. A
    single Bloom filter over all join keys then drops unmatched test rows, customers, relatives and
    addresses at scan time, so none of those tables is shuffled in full.
    """
    source = col("source")
    ids = {
        name: when(source == label, col("id"))
        for name, label in TEST_ROW_SOURCES.items()
    }
    join_keys = {name: _NARROW_ROWS_FACTOR(name) for name in LARGE_DIMENSIONS}
    observation = Observation()
    observed_df = bookings.coalesce(MAX_OBSERVED_TASKS).observe(
        observation,
        sum(map(approx_count_distinct, join_keys.values()), count("*")).alias("keys"),
        *[heavy_hitters(key).alias(name) for name, key in join_keys.items()],
        *[
            struct(F.min(id_col), F.max(id_col)).alias(name)
            for name, id_col in ids.items()
        ],
    )
    stored_df = materialize(observed_df, "window")
    stats = observation.get

    hashes = [
        when(key.isNotNull(), _key_hash(name, key))
        for name, key in (join_keys | ids).items()
    ]
    bloom_filter = build_bloom_filter(
        stored_df, explode(array_compact(array(*hashes))), stats["keys"]
    )
    pruned = _PrunedTables(
        tables, stored_df, bloom_filter, {name: stats[name] for name in ids}
    )
    row_limit = get_group_row_limit(bookings.sparkSession)
    return StoredWindow(
        stored_df, {n: HotValues.above(row_limit, stats[n]) for n in join_keys}, pruned
    )


class _PrunedTables(Tables):
    def __init__(
        self,
        tables: Tables,
        bookings: DataFrame,
        bloom_filter: BloomFilter,
        id_ranges: dict[str, tuple[int | None, int | None]],
    ):
        super().__init__(tables.spark)
        self._tables, self._bookings = tables, bookings
        self._wanted = bloom_filter
        self._id_ranges = id_ranges

    def lookup(self, kind: str) -> DataFrame:
        return self._tables.lookup(kind)

    def _read(self, name: str) -> DataFrame:
        if name not in (*self._id_ranges, *LARGE_DIMENSIONS):
            return self._tables[name]
        return self._tables.narrowed(name, lambda df: self._narrow(name, df))

    def _narrow(self, name: str, df: DataFrame) -> DataFrame:
        if name in self._id_ranges:
            booking_id = col("booking_id")
            in_range_df = df.filter(booking_id.between(*self._id_ranges[name]))
            return self._wanted.passed(in_range_df, _key_hash(name, booking_id))
        if self._tables.is_bucketed:
            ids = self._bookings.select(
                _NARROW_ROWS_FACTOR(name).alias("id")
            ).distinct()
            return df.join(ids, "id", "left_semi")
        return self._wanted.passed(df, _key_hash(name, col("id")))


def _key_hash(table: str, key: Column) -> Column:
    return xxhash64(lit(table), key)
