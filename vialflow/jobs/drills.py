"""Refresh drills for verifying a new storage location before using it in production."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import date, timedelta
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from vialflow.jobs.refresh import (
    RefreshError,
    WrittenSheet,
    read_report,
    refresh_report,
    revenue_cell,
    sheet_path,
)
from vialflow.operators.joins import union_all
from vialflow.sinks.sheet import read_header
from vialflow.sources.tables import Source, open_tables

_DISPLAY_COLUMNS = ["id", "booking_date", "tests", "total_paid_amount"]


class _InjectedFailure(Exception):
    """Aborts a refresh after its files are written but before they are published."""


def rehearse_rollover(
    spark: SparkSession, source: Source, target: str, run_dates: Sequence[date]
) -> DataFrame:
    """Refresh `target` for each date in order and summarize the published report after each run."""
    tables = open_tables(spark, source)

    def refresh_and_summarize(run_date: date) -> DataFrame:
        reported_rows = refresh_report(spark, tables, target, run_date).rows
        return read_report(spark, target).agg(
            lit(run_date).alias("run_date"),
            lit(reported_rows).cast("bigint").alias("rows_reported"),
            count("*").alias("rows_found"),
            lit(len(read_header(spark, sheet_path(spark, target)))).alias(
                "header_cells"
            ),
            F.min(col("booking_date").cast("date")).alias("first_date"),
            F.max(col("booking_date").cast("date")).alias("last_date"),
            F.sum(revenue_cell()).alias("revenue"),
        )

    return union_all([refresh_and_summarize(run_date) for run_date in run_dates])


def rehearse_restart(
    spark: SparkSession, source: Source, target: str, run_date: date
) -> DataFrame:
    """Publish the previous day's report, abort the refresh for `run_date` midway, then retry it.

    Returns snapshots of the published report for the phases `after_stop` and `after_restart`.
    """
    tables = open_tables(spark, source)

    def inject_failure(_sheet: WrittenSheet) -> None:
        raise _InjectedFailure

    def read_snapshot(phase: str) -> DataFrame:
        return read_report(spark, target).select(
            lit(phase).alias("phase"), *_DISPLAY_COLUMNS
        )

    refresh_report(spark, tables, target, run_date - timedelta(days=1))
    try:
        refresh_report(spark, tables, target, run_date, audit=inject_failure)
    except RefreshError as error:
        if not isinstance(error.__cause__, _InjectedFailure):
            raise
    else:
        raise RuntimeError("the stopped refresh reported success")
    after_stop_df = read_snapshot("after_stop")
    refresh_report(spark, tables, target, run_date)
    return after_stop_df.unionByName(read_snapshot("after_restart"))


def rehearse_overlap(
    spark: SparkSession, source: str, target: str, run_date: date
) -> DataFrame:
    """Run the refresh for `run_date` concurrently with a stalled refresh for the previous day.

    The report from two days earlier is published first. Both concurrent runs then pause just before
    publishing, and the newer one resumes first. Returns snapshots of the published report for the
    phases `both_held`, `newer_done` and `older_done`, each with the `runs_succeeded` so far.
    """
    successful_runs = [
        refresh_report(spark, source, target, run_date - timedelta(days=2))
    ]
    snapshots = []

    def start_paused_refresh(day: date) -> Callable[[], None]:
        paused_event, resume_event = Event(), Event()

        def pause_before_publish(_sheet: WrittenSheet) -> None:
            paused_event.set()
            resume_event.wait()

        def resume_and_wait() -> None:
            resume_event.set()
            try:
                successful_runs.append(future.result())
            except RefreshError as error:
                if not error.is_overtaken:
                    raise

        thread_target = inheritable_thread_target(spark)(refresh_report)
        future = executor.submit(
            thread_target, spark, source, target, day, audit=pause_before_publish
        )
        future.add_done_callback(lambda _: paused_event.set())
        exit_stack.callback(resume_event.set)
        paused_event.wait()
        return resume_and_wait

    def record_snapshot(phase: str) -> None:
        state_columns = [
            lit(phase).alias("phase"),
            lit(len(successful_runs)).alias("runs_succeeded"),
        ]
        snapshots.append(
            read_report(spark, target).select(*state_columns, *_DISPLAY_COLUMNS)
        )

    with ThreadPoolExecutor(2) as executor, ExitStack() as exit_stack:
        finish_older = start_paused_refresh(run_date - timedelta(days=1))
        finish_newer = start_paused_refresh(run_date)
        record_snapshot("both_held")
        finish_newer()
        record_snapshot("newer_done")
        finish_older()
        record_snapshot("older_done")
    return union_all(snapshots)
