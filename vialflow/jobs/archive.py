"""Move finished bookings and their test rows from the live tables to the archive."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from vialflow.concurrency import run_concurrently
from vialflow.functions.nulls import is_true
from vialflow.functions.numbers import or_zero
from vialflow.functions.rules import is_cancelled, is_completed
from vialflow.plans.bookings import BOOKING_KEY, all_bookings, all_test_rows
from vialflow.sinks.dataset import Dataset
from vialflow.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# Maps each live table to its booking id column.
_LIVE_TABLES = {"bookings": "id", "booking_tests": "booking_id"}


def archive_bookings(
    spark: SparkSession, source: Source, target: str, before: date
) -> int:
    """Archive completed and cancelled bookings dated before `before` and return the count.

    The two booking tables and two test tables of `source` are published to `target` with the
    bookings moved. A moved booking replaces any archived booking with the same id, including its
    test rows. All four tables are committed atomically, so an interrupted run is safe to retry.

    On later runs, pass `target` as the source too. The archive is range-partitioned by id, and an
    in-place run does not rewrite the partitions below its lowest moved id, which hold most of it.
    """
    tables = open_tables(spark, source)
    dataset = Dataset(spark, target)
    in_place = str(source).rstrip("/") == dataset.root.uri
    is_eligible = (col("booking_date") < before) & (is_completed() | is_cancelled())
    eligible_df = tables["bookings"].filter(is_eligible).select("id")
    moved_count, min_id = eligible_df.agg(count("*"), or_zero(F.min("id"))).first()
    if in_place and not moved_count:
        return 0

    with dataset.publish() as draft:
        previous_bounds = draft.previous.facts.get("range_ends", []) if in_place else []
        retained_bounds = [bound for bound in previous_bounds if bound < min_id]
        draft.keep(
            part for part in draft.previous.parts if not part.startswith("history_")
        )
        outputs = {}
        for live_table, key in _LIVE_TABLES.items():
            archive_table, eligible_ids = f"history_{live_table}", eligible_df.toDF(key)
            draft.keep(f"{archive_table}/below-{bound}" for bound in retained_bounds)
            rewrite_df = tables[archive_table]
            if retained_bounds:
                rewrite_df = rewrite_df.filter(
                    (col(key) >= retained_bounds[-1]) | col(key).isNull()
                )
            is_below_min = col(key) < min_id
            unchanged_df = rewrite_df.filter(~is_true(is_below_min)).join(
                eligible_ids, key, "left_anti"
            )
            moved_df = tables[live_table].join(eligible_ids, key, "left_semi")
            outputs[f"{archive_table}/below-{min_id}"] = rewrite_df.filter(is_below_min)
            outputs[f"{archive_table}/rest"] = unchanged_df.unionByName(moved_df)
            outputs[live_table] = tables[live_table].join(
                eligible_ids, key, "left_anti"
            )
        run_concurrently(spark, outputs, lambda name: draft.write(name, outputs[name]))
        draft.facts.update(moved=moved_count, range_ends=[*retained_bounds, min_id])
    log.info("archived %d bookings dated before %s", moved_count, before)
    return moved_count


def booking_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List each booking's location (live or archive) and test row count for reconciliation."""
    tables = open_tables(spark, source)
    test_counts = (
        all_test_rows(tables).groupBy(*BOOKING_KEY).agg(count("*").alias("test_rows"))
    )
    return (
        all_bookings(tables)
        .join(test_counts, BOOKING_KEY, "left")
        .select(
            *BOOKING_KEY,
            "booking_date",
            "booking_status",
            "total_paid_amount",
            or_zero("test_rows").alias("test_rows"),
        )
    )
