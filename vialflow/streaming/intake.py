"""Streaming aggregations over incoming bookings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from vialflow.functions.numbers import money_total
from vialflow.functions.rules import promo_code
from vialflow.operators.joins import union_all
from vialflow.plans.changes import is_insert
from vialflow.sinks.batch_tables import UpsertTable
from vialflow.streaming.feeds import Feeds
from vialflow.streaming.job import StreamJob, foreach_batch_writer


def hourly_intake(feeds: Feeds, target: str) -> StreamJob:
    """Aggregate new bookings and their value by hour and city. Late rows update their event hour."""
    hourly_totals = (
        feeds.stream("booking_changes")
        .filter(is_insert())
        .select("change_id", "changed_at", "city_id", "promocode", "total_paid_amount")
        .dropDuplicates(["change_id"])
        .withColumn("hour_start", F.window("changed_at", "1 hour")["start"])
        .groupBy("hour_start", "city_id")
        .agg(
            count("*").alias("bookings"),
            count_if(col("promocode") != "").alias("with_promocode"),
            money_total("total_paid_amount").alias("booked_amount"),
        )
    )
    table = UpsertTable(feeds.spark, f"{target}/hours", ["hour_start", "city_id"])
    return StreamJob(
        feeds, [foreach_batch_writer(hourly_totals, target, table.upsert)], table.read
    )


def promocode_bursts(feeds: Feeds, target: str, min_uses: int = 3) -> StreamJob:
    """Find promo codes used at least `min_uses` times in a 24-hour window sliding every six hours.

    Streaming does not support distinct counts, and a set of customers would grow with a code's
    popularity. Instead, rows are deduplicated by window, code and customer, and then counted.
    """
    keys = ["window_start", "code"]
    promo_events = (
        feeds.stream("booking_changes")
        .withColumn("code", promo_code())
        .filter(is_insert() & col("code").isNotNull())
        .select(
            "change_id",
            "changed_at",
            "code",
            "customer_id",
            "promocode_discount_amount",
        )
    )

    def assign_windows(df: DataFrame, *columns: str) -> DataFrame:
        window = F.window("changed_at", "24 hours", "6 hours")
        return df.select(window["start"].alias("window_start"), "code", *columns)

    uses = promo_events.dropDuplicates(["change_id"])
    distinct_customers = assign_windows(promo_events, "customer_id").dropDuplicates()
    bursts = (
        union_all(
            [
                assign_windows(uses, "change_id", "promocode_discount_amount"),
                distinct_customers,
            ]
        )
        .groupBy(*keys)
        .agg(
            count("change_id").alias("uses"),
            count("customer_id").alias("customers"),
            money_total("promocode_discount_amount").alias("promocode_discount"),
        )
        .filter(col("uses") >= min_uses)
    )
    table = UpsertTable(feeds.spark, f"{target}/windows", keys)
    return StreamJob(
        feeds, [foreach_batch_writer(bursts, target, table.upsert)], table.read
    )
