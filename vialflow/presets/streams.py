"""Presets that replay the stored tables through the streaming jobs in several micro-batches."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from vialflow.presets import COPIED_AT, RUN_DATE
from vialflow.storage import new_scratch_path
from vialflow.streaming import dispatch, ingest, intake, report, sessions
from vialflow.streaming.feeds import ReplayFeeds
from vialflow.streaming.job import StreamJob


def stream_live_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the report for live bookings only, with the clock fixed at the run date."""
    settings = {
        "copied_at": COPIED_AT,
        "clock": lambda: RUN_DATE,
        "with_archive": False,
    }
    return _run_replay(report.live_report, spark, folder, **settings).drop("source")


def stream_report_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full report across a date rollover.

    Changes published before midnight are processed on the run date, and the rest on the next day.
    """
    feeds = ReplayFeeds(spark, folder, batches=2)
    target = new_scratch_path(spark, "rollover")
    next_day = RUN_DATE + timedelta(days=1)
    is_before_midnight = col("published_at").cast("date") < next_day

    def run_for_date(run_date: date, change_filter: Column) -> DataFrame:
        feeds.release("booking_changes", change_filter)
        return report.live_report(
            feeds, target, COPIED_AT, clock=lambda: run_date
        ).catch_up()

    run_for_date(RUN_DATE, is_before_midnight)
    return run_for_date(next_day, ~is_before_midnight)


def stream_change_ingest(spark: SparkSession, folder: str) -> DataFrame:
    change_log = _run_replay(ingest.change_ingest, spark, folder)
    return change_log.select(
        "change_id", "id", "op", "changed_at", "lag_seconds", "is_late"
    )


def stream_booking_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return _run_replay(report.booking_enrichment, spark, folder)


def stream_test_lists(spark: SparkSession, folder: str) -> DataFrame:
    return _run_replay(report.booked_test_lists, spark, folder)


def stream_hourly_intake(spark: SparkSession, folder: str) -> DataFrame:
    return _run_replay(intake.hourly_intake, spark, folder)


def stream_promocode_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return _run_replay(intake.promocode_bursts, spark, folder)


def stream_slot_load(spark: SparkSession, folder: str) -> DataFrame:
    return _run_replay(dispatch.slot_load, spark, folder)


def stream_assignment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _run_replay(dispatch.assignment_alerts, spark, folder)


def stream_booking_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _run_replay(sessions.booking_sessions, spark, folder)


def _run_replay(
    job: Callable[..., StreamJob], spark: SparkSession, folder: str, **settings: object
) -> DataFrame:
    return job(
        ReplayFeeds(spark, folder), new_scratch_path(spark, job.__name__), **settings
    ).catch_up()
