"""Base views of live and archived bookings, shared by the other plans.

The same id can appear in both tables with different values and tests. Booking rows therefore have
the composite key (`source`, `id`), which is the join key for every join to test rows.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vialflow.functions.clock import in_date_window
from vialflow.operators.joins import union_all
from vialflow.sources.tables import Tables

LIVE = "live"
HISTORY = "history"
BOOKING_KEY = ["source", "id"]
PATIENT_KEY = ["customer_id", "family_member_id"]

# Maps each table of test rows to the `source` of its parent bookings.
TEST_ROW_SOURCES = {"history_booking_tests": HISTORY, "booking_tests": LIVE}


def tag_and_union(history: DataFrame, live: DataFrame) -> DataFrame:
    """Union history and live rows, prepending a `source` column with each row's origin."""
    return history.select(lit(HISTORY).alias("source"), "*").unionByName(
        live.select(lit(LIVE).alias("source"), "*")
    )


def all_bookings(tables: Tables) -> DataFrame:
    """Return all booking rows. As in the report, an id present in both tables appears twice."""
    return tag_and_union(tables["history_bookings"], tables["bookings"])


def unique_bookings(tables: Tables) -> DataFrame:
    """Return bookings deduplicated by id, preferring the live row over the archived one."""
    live = tables["bookings"]
    return tag_and_union(tables["history_bookings"].join(live, "id", "left_anti"), live)


def upcoming_bookings(tables: Tables, run_date: date, days_ahead: int = 1) -> DataFrame:
    """Return booking rows of any status dated `run_date` or up to `days_ahead` days later."""
    return all_bookings(tables).filter(
        in_date_window(col("booking_date"), run_date, days_ahead)
    )


def all_test_rows(
    tables: Tables, sources: Collection[str] = (HISTORY, LIVE)
) -> DataFrame:
    """Return `source`, `id` and `test_id` for all test rows in `sources`, including orphans."""
    return union_all(
        tables[table_name].selectExpr(
            f"'{source}' AS source", "booking_id AS id", "test_id"
        )
        for table_name, source in TEST_ROW_SOURCES.items()
        if source in sources
    )
