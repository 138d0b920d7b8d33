"""Reverse index from changed source rows to the report rows that depend on them.

For each booking in the report, the index records every row it references, directly or through
several joins. Unmatched foreign keys are indexed too, since the referenced row may be inserted
later. The index is append-only between full rebuilds of the report; a stale entry only causes one
report row to be recomputed unnecessarily.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from vialflow.operators.joins import bloom_semi_join, union_all
from vialflow.plans import links
from vialflow.plans.bookings import BOOKING_KEY, HISTORY, LIVE, TEST_ROW_SOURCES
from vialflow.plans.window import StoredWindow
from vialflow.sources.schemas import LARGE_DIMENSIONS

INDEX_ENTRY_KEY = ["table_name", "link"]

# Changes to these tables already contain the booking ID, so they need no index entries.
BOOKING_SOURCES = {"bookings": LIVE, "history_bookings": HISTORY}
_DIRECTLY_KEYED_TABLES = BOOKING_SOURCES | TEST_ROW_SOURCES

# Maps each foreign key column to its lookup kind. `category_id` comes from the promo code.
_LOOKUP_FOREIGN_KEYS = {
    "city_id": "cities",
    "lab_id": "labs",
    "phlebo_id": "phlebos",
    "booking_by_id": "manages",
    "category_id": "promocode_categories",
}


def build_index_entries(window: StoredWindow, test_rows: DataFrame) -> DataFrame:
    """Return the `table_name`, hashed join key (`link`) and booking key of each booking dependency."""
    booking_entries = [
        *[
            _build_index_entry(name, links._NARROW_ROWS_FACTOR(name))
            for name in LARGE_DIMENSIONS
        ],
        *[
            _build_index_entry("lookups", col(column), lit(kind))
            for column, kind in _LOOKUP_FOREIGN_KEYS.items()
        ],
        _build_index_entry("promocodes", lower("promocode")),
    ]
    test_entries = [
        _build_index_entry("lab_tests", col("test_id")),
        _build_index_entry("tests_and_packages_masters", col("test_and_package_id")),
    ]
    bookings = links.with_promo_category(window.bookings, window.tables)
    tests = links.with_lab_test(test_rows.distinct(), window.tables)
    entry_dfs = [
        df.select(inline(array(*entries)), *BOOKING_KEY)
        for df, entries in [(bookings, booking_entries), (tests, test_entries)]
    ]
    return union_all(entry_dfs).filter("link IS NOT NULL")


def get_changed_booking_keys(
    changes: DataFrame, tables: Collection[str] = tuple(_DIRECTLY_KEYED_TABLES)
) -> DataFrame:
    """Return the booking key for each change to a booking or test row."""
    source_by_table = create_map(
        *[lit(item) for entry in _DIRECTLY_KEYED_TABLES.items() for item in entry]
    )
    return changes.filter(col("table_name").isin(*tables)).select(
        source_by_table[col("table_name")].alias("source"),
        coalesce("booking_id", "id").alias("id"),
    )


def find_dependent_booking_keys(
    changes: DataFrame, tables: Collection[str], index: DataFrame
) -> DataFrame:
    """Return the keys of all bookings that depend on a changed row in `tables`.

    Only the entries for those tables are scanned, and they are probed against a Bloom filter of the
    changes. The result may include a few false positives, but the index is never shuffled, even for
    a hot key such as a lab referenced by a third of all bookings.
    """
    is_indexed_table = col("table_name").isin(
        sorted(set(tables) - _DIRECTLY_KEYED_TABLES.keys())
    )
    key_hash = (
        when(col("table_name") == "lookups", _hash_join_key(col("id"), col("kind")))
        .when(col("table_name") == "promocodes", _hash_join_key(lower("promocode")))
        .otherwise(_hash_join_key(col("id")))
    )
    changed_keys = changes.filter(is_indexed_table).select(
        "table_name", key_hash.alias("link")
    )
    return bloom_semi_join(
        index.filter(is_indexed_table), INDEX_ENTRY_KEY, changed_keys
    ).select(BOOKING_KEY)


def _build_index_entry(table_name: str, *key_columns: Column) -> Column:
    return struct(
        lit(table_name).alias("table_name"), _hash_join_key(*key_columns).alias("link")
    )


def _hash_join_key(value: Column, *qualifiers: Column) -> Column:
    return when(value.isNotNull(), xxhash64(value, *qualifiers))
