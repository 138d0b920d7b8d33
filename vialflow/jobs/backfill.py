"""Backfill past report rows, which the daily refresh overwrites, into a table partitioned by month."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from vialflow.functions.rules import DEFAULT_BRAND
from vialflow.plans.bookings import all_bookings, upcoming_bookings
from vialflow.plans.report import (
    build_report_rows,
    open_report_tables,
    build_window_report_rows,
)
from vialflow.sinks.dataset import Dataset
from vialflow.sources.schemas import REPORT_TABLES
from vialflow.sources.tables import Source, open_tables
from vialflow.storage import transient_results


def backfill_report(
    spark: SparkSession, source: Source, target: str, brand: str = DEFAULT_BRAND
) -> None:
    """Overwrite `target` with the report rows of all dated bookings, partitioned by booking month.

    Ages are computed as of the visit date, so a stored row does not depend on when it was built.
    """
    tables = open_tables(spark, source)
    tables.require(REPORT_TABLES)
    dated_bookings = all_bookings(tables).filter(col("booking_date").isNotNull())
    month = substring(col("booking_date").cast("string"), 1, len("yyyy-MM"))
    with transient_results(spark), Dataset(spark, target).publish() as draft:
        report_df = build_report_rows(
            dated_bookings, tables, col("booking_date"), brand=brand
        )
        # Rebalance so that each task does not write a small file to every month's partition. It
        # also lets Spark split a skewed month across several tasks.
        draft.write_split(
            report_df.withColumn("month", month).hint("rebalance", "month"), by="month"
        )
        if not draft.parts:
            draft.write("empty", report_df.filter("false"))


def rebuild_month(
    spark: SparkSession,
    source: Source,
    target: str,
    month: date,
    brand: str = DEFAULT_BRAND,
) -> int:
    """Overwrite the partition containing the date `month` and return its new row count.

    The files of other partitions are neither read nor written.
    """
    start_date = month.replace(day=1)
    days_ahead = monthrange(month.year, month.month)[1] - 1
    tables = open_report_tables(open_tables(spark, source), start_date, days_ahead)
    bookings = upcoming_bookings(tables, start_date, days_ahead)
    with transient_results(spark), Dataset(spark, target).publish() as draft:
        report_df = build_window_report_rows(
            bookings, tables, col("booking_date"), brand=brand
        )
        draft.keep(draft.previous.parts)
        return draft.write(_part_name(month), report_df)


def read_backfill(
    spark: SparkSession, target: str, month: date | None = None
) -> DataFrame:
    """Read the backfilled report rows for `month`, or for all months if it is omitted."""
    version = Dataset(spark, target).current()
    return version.read(_part_name(month)) if month else version.read(*version.parts)


def _part_name(month: date) -> str:
    return f"{month.year:04d}-{month.month:02d}"
