"""Incremental sessionization of bookings by customer."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
)

from vialflow.functions.clock import epoch_seconds
from vialflow.functions.nulls import all_not_null, is_true
from vialflow.functions.numbers import floor_div, money_total, or_zero
from vialflow.operators.joins import union_all, filter_by_key_range
from vialflow.sinks.batch_tables import AppendTable, UpsertTable
from vialflow.streaming.feeds import Feeds
from vialflow.streaming.job import StreamJob, cached, foreach_batch_writer

_PERIOD_KEY = ["customer_id", "period"]

# A session's ID is taken from one of its periods and stays stable as the session grows.
_SESSION_KEY = ["customer_id", "session"]
_PATIENT_KEY = [*_SESSION_KEY, "family_member_id"]
_OUTPUT_COLUMNS = [
    "customer_id",
    "session_start",
    "session_end",
    "bookings",
    "patients",
    "booked_amount",
]


def booking_sessions(feeds: Feeds, target: str, pause_minutes: int = 30) -> StreamJob:
    """Group each customer's bookings into sessions with no gap longer than `pause_minutes`.

    Spark's session windows require a watermark, which would drop late bookings, and sort all of a
    customer's rows in one task. Instead, time is bucketed into periods as long as the session gap,
    so a period never spans two sessions. Each micro-batch is aggregated by period and merged only
    with the same customer's stored sessions within one gap of it. When sessions merge, the one with
    the most patients survives, so a long-running session never has to be reprocessed in full.
    """
    pause = timedelta(minutes=pause_minutes)
    sessions = UpsertTable(
        feeds.spark, f"{target}/sessions", _SESSION_KEY, order=["end_second"]
    )
    patients = AppendTable(feeds.spark, f"{target}/patients")

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        period = floor_div(epoch_seconds(col("created_at")), int(pause.total_seconds()))
        with cached(batch_df.withColumn("period", period)) as new_bookings:
            spans = periods = _aggregate_activity_periods(new_bookings)
            if sessions.exists():
                nearby_sessions = sessions.read(
                    lambda stored: _within_pause(stored, periods, pause)
                )
                spans = union_all([periods, nearby_sessions])
            with cached(_chained(spans, pause)) as assignments:
                new_patients = _get_new_session_patients(
                    new_bookings, assignments, patients, batch
                )
                patients.append(new_patients.withColumn("batch", lit(batch)), batch)
                added_patients = patients.read().filter(col("batch") == batch)
                sessions.upsert(
                    _merged(assignments, added_patients),
                    batch,
                    col("bookings").isNull(),
                )

    bookings = feeds.stream("bookings").filter(
        all_not_null("customer_id", "created_at")
    )
    bookings = bookings.select(
        "customer_id", "family_member_id", "created_at", "total_paid_amount"
    )
    writer = foreach_batch_writer(bookings, target, process_batch)
    return StreamJob(feeds, [writer], lambda: sessions.read().select(_OUTPUT_COLUMNS))


def _aggregate_activity_periods(bookings: DataFrame) -> DataFrame:
    """Aggregate bookings by customer and period into session rows with a null ID and patient count."""
    return bookings.groupBy(_PERIOD_KEY).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        count("*").alias("bookings"),
        money_total("total_paid_amount").alias("booked_amount"),
        lit(None).cast("bigint").alias("session"),
        lit(None).cast("bigint").alias("patients"),
    )


def _within_pause(stored: DataFrame, periods: DataFrame, pause: timedelta) -> DataFrame:
    """Return the stored session rows within `pause` of a new period.

    Sessions only grow, so if one version of a session matches, its later versions match too.

    The batch's earliest time is pushed down to the scan to skip sessions that ended too early. The
    rest are joined to the periods on customer and day, which bounds both sides even for a
    high-volume customer.
    """

    def explode_days(start: Column, end: Column) -> Column:
        return explode(sequence(start.cast("date"), end.cast("date")))

    start = col("session_start")
    end = col("session_end")
    padded_periods = periods.select(
        "customer_id",
        (start - pause).alias("earliest"),
        (end + pause).alias("latest"),
        explode_days(start - pause, end + pause).alias("day"),
    )
    min_end_second = periods.agg(epoch_seconds(F.min(start) - pause)).first()[0]
    return (
        stored.filter(isnull("end_second") | (col("end_second") >= min_end_second))
        .withColumn("day", explode_days(start, end))
        .join(padded_periods, ["customer_id", "day"])
        .filter((start <= col("latest")) & (end >= col("earliest")))
        .select(stored.columns)
        .distinct()
    )


def _chained(spans: DataFrame, pause: timedelta) -> DataFrame:
    """Assign each new period and stored session the ID of the session it merges into (`heir`)."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "session"
    )
    previous_max_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chain_window = Window.partitionBy("customer_id", "chain")
    largest_session = max_by("session", struct("patients", "session")).over(
        chain_window
    )
    return (
        spans.withColumn(
            "opens", ~is_true(col("session_start") <= previous_max_end + pause)
        )
        .withColumn("chain", count_if("opens").over(customer_window))
        .withColumn(
            "heir", coalesce(largest_session, F.min("period").over(chain_window))
        )
    )


def _get_new_session_patients(
    bookings: DataFrame, assignments: DataFrame, patients: AppendTable, batch: int
) -> DataFrame:
    """Return patients from the batch and from merged sessions that are new to the surviving session."""
    target_columns = ["customer_id", col("heir").alias("session"), "family_member_id"]
    period_patients = bookings.select(*_PERIOD_KEY, "family_member_id").dropna()
    batch_patients = period_patients.join(assignments, _PERIOD_KEY).select(
        target_columns
    )
    if not patients.exists():
        return batch_patients.distinct()
    stored_patients = filter_by_key_range(
        patients.read().filter(col("batch") < batch), "session", assignments
    )
    reassigned_patients = stored_patients.join(
        assignments.filter("session <> heir"), _SESSION_KEY
    ).select(target_columns)
    existing_patients = stored_patients.join(
        assignments.filter("session = heir"), _SESSION_KEY, "left_semi"
    )
    return (
        batch_patients.union(reassigned_patients)
        .distinct()
        .join(existing_patients, _PATIENT_KEY, "left_anti")
    )


def _merged(assignments: DataFrame, added_patients: DataFrame) -> DataFrame:
    """Return updated totals for surviving sessions and tombstones for the sessions merged into them."""
    totals = (
        assignments.groupBy("customer_id", col("heir").alias("session"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("bookings").alias("bookings"),
            F.max("patients").alias("patients"),
            money_total("booked_amount").alias("booked_amount"),
        )
        .join(added_patients.groupBy(_SESSION_KEY).count(), _SESSION_KEY, "left")
        .withColumn("patients", or_zero("patients") + or_zero("count"))
        .drop("count")
    )
    tombstones = assignments.filter("session <> heir").select(
        *_SESSION_KEY, "session_start", "session_end"
    )
    # Parquet predicate pushdown works on integers, but not on these timestamp columns.
    end_second = epoch_seconds(col("session_end"))
    return union_all([totals, tombstones]).withColumn("end_second", end_second)
