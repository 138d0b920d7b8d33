"""Incrementally merge the change feed into a stored copy of the live bookings, in daily batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vialflow.plans.changes import changed_after, is_delete, get_latest_states
from vialflow.sinks.batch_tables import UpsertTable
from vialflow.sources.schemas import BOOKING_SCHEMA
from vialflow.sources.tables import Source, open_tables


def merge_booking_changes(
    spark: SparkSession, source: Source, target: str, copied_at: datetime
) -> list[str]:
    """Upsert each day's published changes into `target`, oldest first, and return the days merged.

    The first run bootstraps from the live table snapshot taken at `copied_at`. Each daily batch
    writes only the bookings that changed. Every booking stores its latest `change_id`, so a
    late-arriving change cannot overwrite a newer one or restore a deleted booking. A deleted
    booking is kept only as a tombstone with that `change_id`.

    Each day is checkpointed in the same commit as its data, so an interrupted run resumes from the
    first unfinished day. A day that has gained rows since it was merged is merged again.
    """
    tables = open_tables(spark, source)
    target_table = _merged_table(spark, target)
    if not target_table.exists():
        initial_cdc_columns = {
            "change_id": lit(None).cast("bigint"),
            "op": lit("insert"),
        }
        snapshot_df = tables["bookings"].withColumns(initial_cdc_columns)
        target_table.upsert(
            snapshot_df, target_table.next_batch(), newness=col("change_id"), merged={}
        )

    changes_df = tables["booking_changes"].filter(changed_after(copied_at))
    published_date = col("published_at").cast("date")
    merged_counts = target_table.dataset.current().facts["merged"]
    daily_counts = sorted(changes_df.groupBy(published_date).count().collect())
    pending_counts = {
        day: count
        for day, count in daily_counts
        if merged_counts.get(day.isoformat()) != count
    }
    for day, count in pending_counts.items():
        merged_counts[day.isoformat()] = count
        latest_df = get_latest_states(changes_df.filter(published_date == day))
        target_table.upsert(
            latest_df,
            target_table.next_batch(),
            is_delete(),
            col("change_id"),
            merged=merged_counts,
        )
    return [day.isoformat() for day in pending_counts]


def read_merged_bookings(spark: SparkSession, target: str) -> DataFrame:
    """Read the live bookings as of the last day merged into `target`."""
    return _merged_table(spark, target).read().select(*BOOKING_SCHEMA)


def _merged_table(spark: SparkSession, target: str) -> UpsertTable:
    return UpsertTable(spark, target, ["id"])
