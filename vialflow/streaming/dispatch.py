"""Real-time metrics for dispatchers, with support for retractions as bookings change."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from vialflow.functions.clock import timestamp_ntz_literal, slot_label
from vialflow.functions.nulls import is_true
from vialflow.functions.numbers import or_zero, sum_if
from vialflow.functions.rules import is_cancelled
from vialflow.operators.joins import (
    join_back,
    lookup_join,
    range_pruned_semi_join,
    union_all,
    filter_by_key_range,
)
from vialflow.plans.changes import is_delete, is_insert, get_latest_changes
from vialflow.sinks.batch_tables import UpsertTable
from vialflow.sinks.dataset import Dataset
from vialflow.streaming.feeds import Feeds
from vialflow.streaming.job import StreamJob, cached, foreach_batch_writer

_SLOT_KEY = ["city_id", "booking_date", "slot"]
_LOAD_COLUMNS = ["visits", "unassigned"]


def slot_load(feeds: Feeds, target: str) -> StreamJob:
    """Maintain visit counts per city and slot, including how many have no collector assigned.

    A state table tracks the slot each booking was last counted in. Each micro-batch retracts its
    bookings from those slots and adds them to their new ones, so only affected slots are upserted.
    """
    placements = UpsertTable(feeds.spark, f"{target}/placements", ["id"])
    loads = UpsertTable(feeds.spark, f"{target}/loads", _SLOT_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_latest_changes(batch_df)) as incoming_df:
            existing_df = incoming_df.limit(0)
            if placements.exists():
                existing_df = placements.read(
                    lambda df: range_pruned_semi_join(df, "id", incoming_df)
                )
            with cached(_get_placement_changes(incoming_df, existing_df)) as moves:
                # Upsert the loads first, since retrying the batch requires the old placements.
                loads.upsert(
                    _compute_updated_loads(moves, loads),
                    batch_id,
                    deletes=col("visits") == 0,
                )
                placements.upsert(moves.drop("old_place"), batch_id)

    placement = struct(
        "city_id",
        "booking_date",
        slot_label(col("booking_time")).alias("slot"),
        col("phlebo_id").isNull().alias("is_unassigned"),
    )
    is_counted = ~is_delete() & ~is_cancelled() & col("booking_date").isNotNull()
    changes_df = feeds.stream("booking_changes")
    changes_df = changes_df.select(
        "id", "change_id", when(is_counted, placement).alias("place")
    )
    return StreamJob(
        feeds, [foreach_batch_writer(changes_df, target, process_batch)], loads.read
    )


def _get_placement_changes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming placements that are newer than the existing ones, each with its `old_place`."""
    return (
        lookup_join(
            incoming_df,
            "id",
            existing_df,
            {"old_change_id": "change_id", "old_place": "place"},
        )
        .filter("old_change_id IS NULL OR change_id > old_change_id")
        .drop("old_change_id")
    )


def _compute_updated_loads(moves: DataFrame, loads: UpsertTable) -> DataFrame:
    """Return updated totals for the slots that bookings moved into or out of."""
    deltas_df = union_all(
        moves.filter(col(column).isNotNull()).select(
            f"{column}.*", lit(delta).alias("step")
        )
        for column, delta in [("place", 1), ("old_place", -1)]
    )
    slot_deltas_df = deltas_df.groupBy(*_SLOT_KEY).agg(
        F.sum("step").alias("visits"),
        sum_if(col("is_unassigned"), "step").alias("unassigned"),
    )
    if not loads.exists():
        return slot_deltas_df
    stored_df = loads.read(
        lambda df: filter_by_key_range(df, "booking_date", deltas_df)
    )
    stored_df = stored_df.select(*_SLOT_KEY, struct(*_LOAD_COLUMNS).alias("stored"))
    return join_back(slot_deltas_df, stored_df, _SLOT_KEY, "left").select(
        *_SLOT_KEY,
        *[
            (col(name) + or_zero(f"stored.{name}")).alias(name)
            for name in _LOAD_COLUMNS
        ],
    )


def assignment_alerts(feeds: Feeds, target: str, minutes: int = 60) -> StreamJob:
    """Emit an alert for each booking that had no collector `minutes` after it was placed.

    Cancelling or deleting the booking also resolves it. Deadlines use event time: the maximum
    `changed_at` seen so far. Bookings that are not yet due are kept in a small state table checked
    by every micro-batch, so an alert fires even if its booking receives no further changes.
    """
    alerts = UpsertTable(feeds.spark, f"{target}/alerts", ["id"])
    pending_state = Dataset(feeds.spark, f"{target}/waiting")
    deadline = col("placed_at") + timedelta(minutes=minutes)
    is_resolved_in_time = is_true(col("resolved_at") <= deadline)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df, pending_state.publish() as draft:
            previous_state = draft.previous
            max_event_time = (
                updates_df.agg(F.max("last_changed_at")).first()[0] or datetime.min
            )
            bookings_df = updates_df.filter(col("placed_at").isNotNull()).drop(
                "last_changed_at"
            )
            if previous_state.parts:
                max_event_time = max(
                    max_event_time,
                    datetime.fromisoformat(previous_state.facts["clock"]),
                )
                pending_df = previous_state.read("bookings").join(
                    updates_df, "id", "left_anti"
                )
                bookings_df = bookings_df.unionByName(pending_df)
            is_due = deadline < timestamp_ntz_literal(max_event_time)
            due_df = bookings_df.filter(is_due).withColumn(
                "is_open", col("resolved_at").isNull()
            )
            alerts.upsert(due_df, batch_id, deletes=is_resolved_in_time)
            draft.write("bookings", bookings_df.filter(~is_due & ~is_resolved_in_time))
            draft.facts["clock"] = max_event_time.isoformat()

    is_resolution = col("phlebo_id").isNotNull() | is_cancelled() | is_delete()
    booking_state_df = (
        feeds.stream("booking_changes")
        .groupBy("id")
        .agg(
            F.min(when(is_insert(), col("changed_at"))).alias("placed_at"),
            F.min(when(is_resolution, col("changed_at"))).alias("resolved_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    return StreamJob(
        feeds,
        [foreach_batch_writer(booking_state_df, target, process_batch)],
        alerts.read,
    )
