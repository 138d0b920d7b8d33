"""Booking history derived from the change data capture (CDC) feed.

The feed contains duplicate and late-arriving changes, so a booking's changes are always ordered by
`change_id`, never by event time or arrival time.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from vialflow.functions import rules
from vialflow.functions.clock import timestamp_ntz_literal, date_shift, in_date_window
from vialflow.functions.nulls import all_not_null
from vialflow.functions.text import differing_fields
from vialflow.operators.ordered import (
    OrderedGroups,
    last_per_group,
    build_ordered_groups,
)
from vialflow.sources.schemas import BOOKING_SCHEMA
from vialflow.sources.tables import Source, Tables, open_tables

VERSIONED_COLUMNS = [
    "booking_date",
    "booking_time",
    "phlebo_id",
    "booking_tracking_id",
    "booking_status",
]


def is_insert() -> Column:
    return col("op") == "insert"


def is_delete() -> Column:
    return col("op") == "delete"


def changed_after(cutoff: datetime) -> Column:
    return col("changed_at") > timestamp_ntz_literal(cutoff)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each booking, by `change_id`.

    A row with a null `change_id` is a snapshot row and is superseded by any change.
    """
    return last_per_group(changes, ["id"], struct("change_id"))


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return each changed booking's latest state, `change_id` and `op`; deletes null the state."""
    state = when(
        ~is_delete(), struct(*[name for name in BOOKING_SCHEMA if name != "id"])
    )
    latest = get_latest_changes(
        changes.select("id", state.alias("state"), "change_id", "op")
    )
    return latest.select("id", "state.*", "change_id", "op")


def build_change_sequences(changes: DataFrame, *columns: Column | str) -> OrderedGroups:
    """Return each booking's changes, ordered, deduplicated and projected to `columns`."""
    projected = changes.select("id", "change_id", *columns)
    return build_ordered_groups(projected, ["id"], ["change_id"], drop_copies=True)


def booking_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each booking's schedule, collector and stage.

    A version starts when the booking appears or one of `VERSIONED_COLUMNS` changes, and is valid
    until the next version starts or the booking is deleted.
    """
    state = struct(*VERSIONED_COLUMNS, "deleted")
    starts_version = ~col("deleted")
    changes = open_tables(spark, source)["booking_changes"]
    return (
        build_change_sequences(
            changes, "changed_at", is_delete().alias("deleted"), *VERSIONED_COLUMNS
        )
        .with_previous("previous_state", state)
        .then(lambda df: df.filter(~state.eqNullSafe(col("previous_state"))))
        .with_next("valid_to", col("changed_at"))
        .with_running_count("version_no", starts_version)
        .rows.filter(starts_version)
        .select(
            "id",
            col("version_no").cast("int"),
            "change_id",
            *VERSIONED_COLUMNS,
            col("changed_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def booking_reschedules(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize reschedules per booking: count, count after assignment, and net shift in days."""
    changes = open_tables(spark, source)["booking_changes"].filter(~is_delete())
    visit = struct("booking_date", "booking_time").alias("visit")
    transitions = build_change_sequences(
        changes, "changed_at", "phlebo_id", visit
    ).with_previous("before", struct("visit", "phlebo_id"))
    is_rescheduled = col("visit") != col("before.visit")
    first_date = min_by("visit.booking_date", "change_id")
    last_date = max_by("visit.booking_date", "change_id")
    return (
        transitions.rows.groupBy("id")
        .agg(
            count_if(is_rescheduled).alias("moves"),
            count(when(is_rescheduled, col("before.phlebo_id"))).alias(
                "moves_after_assignment"
            ),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            datediff(last_date, first_date).alias("shift_days"),
            max_by("changed_at", when(is_rescheduled, col("change_id"))).alias(
                "last_moved_at"
            ),
        )
        .filter(col("moves") > 0)
    )


def report_history_replay(
    spark: SparkSession,
    source: Source,
    first_run: date,
    last_run: date,
    run_time: time = time(6),
) -> DataFrame:
    """Reconstruct the live bookings that the report listed as of `run_time` on each past day.

    Changes are bucketed by the first run they were visible to and reduced to the latest per
    booking, so later stages see at most one row per booking and run, however often it changed.
    """
    report_columns = [
        "booking_date",
        "booking_time",
        "phlebo_id",
        "booking_stage",
        "booking_status",
    ]
    change_date = col("changed_at").cast("date")
    run_time_offset = datetime.combine(date.min, run_time) - datetime.min
    same_day_run_at = change_date.cast("timestamp_ntz") + run_time_offset
    next_run = when(col("changed_at") <= same_day_run_at, change_date).otherwise(
        date_shift(change_date, 1)
    )
    latest_per_run = (
        open_tables(spark, source)["booking_changes"]
        .filter(~changed_after(datetime.combine(last_run, run_time)))
        .withColumn("booking_stage", rules.booking_stage())
        .groupBy("id", greatest(next_run, lit(first_run)).alias("seen_from"))
        .agg(F.max(struct("change_id", "op", *report_columns)).alias("change"))
    )
    run_window = Window.partitionBy("id").orderBy("seen_from")
    states = latest_per_run.select(
        "id",
        "seen_from",
        coalesce(lead("seen_from").over(run_window), date_shift(last_run, 1)).alias(
            "replaced_on"
        ),
        F.max("change").over(run_window).alias("state"),
    ).select("*", "state.*")
    report_dates = array(date_shift(col("booking_date"), -1), "booking_date")
    return (
        states.filter(~is_delete())
        .withColumn("run_date", explode(report_dates))
        .filter("run_date >= seen_from AND run_date < replaced_on")
        .select("run_date", "id", *report_columns)
    )


def report_delta(
    spark: SparkSession, source: Source, copied_at: datetime, refreshed_at: datetime
) -> DataFrame:
    """Return the live bookings added to, removed from or changed in the report's date window.

    The old report is built from the live table snapshot taken at `copied_at`. The new one covers
    the same two days and also applies the changes up to `refreshed_at`.
    """
    tables = open_tables(spark, source)
    changes = tables["booking_changes"].filter(changed_after(copied_at))
    in_window = in_date_window(col("booking_date"), copied_at.date())
    change_type = (
        when(col("stored").isNull(), "added")
        .when(col("fed").isNull(), "removed")
        .otherwise("changed")
    )
    return _find_state_mismatches(
        changes.filter(~changed_after(refreshed_at)), tables, in_window
    ).select(
        "id",
        change_type.alias("difference"),
        col("differing_columns").alias("changed_columns"),
    )


def feed_snapshot_drift(
    spark: SparkSession, source: Source, copied_at: datetime
) -> DataFrame:
    """Reconcile the feed against the live table snapshot. Mismatches suggest lost changes."""
    tables = open_tables(spark, source)
    changes = tables["booking_changes"].filter(~changed_after(copied_at))
    mismatch_type = (
        when(col("fed").isNull(), "not_deleted")
        .when(col("stored").isNull(), "missing")
        .otherwise("different")
    )
    return _find_state_mismatches(changes, tables, counts=lit(True)).select(
        "id", "change_id", mismatch_type.alias("finding"), "differing_columns"
    )


def _find_state_mismatches(
    changes: DataFrame, tables: Tables, counts: Column
) -> DataFrame:
    """Find bookings whose latest feed state (`fed`) differs from the live table row (`stored`).

    A side is null if the booking is absent from it or fails the `counts` predicate. When both
    sides are non-null, `differing_columns` lists the mismatched columns.
    """
    booking = struct(*BOOKING_SCHEMA)
    feed_states = get_latest_changes(changes).select(
        "id", "change_id", when(counts & ~is_delete(), booking).alias("fed")
    )
    snapshot_states = (
        tables["bookings"].filter(counts).select("id", booking.alias("stored"))
    )
    differing_columns = differing_fields(col("fed"), col("stored"), BOOKING_SCHEMA)
    return (
        feed_states.join(snapshot_states, "id", "left")
        .filter(~col("fed").eqNullSafe(col("stored")))
        .withColumn(
            "differing_columns", when(all_not_null("fed", "stored"), differing_columns)
        )
    )
