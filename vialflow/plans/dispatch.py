"""Dispatch planning for collectors (phlebotomists): demand, assignment and punctuality."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping,
    inline,
    lit,
    min_by,
    replace,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from vialflow.functions import rules
from vialflow.functions.clock import (
    SLOT_SECONDS,
    epoch_seconds,
    resolve_date,
    slot_label,
    slot_number,
)
from vialflow.functions.nulls import all_not_null, is_true
from vialflow.functions.numbers import money_total, or_zero, sum_if
from vialflow.operators.allotment import allocate_resources
from vialflow.operators.joins import join_back, lookup_join
from vialflow.operators.ordered import first_per_group, build_ordered_groups
from vialflow.operators.ranks import cumulative_counts, quantile
from vialflow.plans import links
from vialflow.plans.bookings import all_bookings, unique_bookings
from vialflow.plans.changes import is_delete
from vialflow.sources.tables import Source, Tables, open_tables
from vialflow.storage import materialize

# How long one visit occupies a collector.
VISIT_SECONDS = 1800

PACE_DAYS = [0, 1, 2, 3, 7, 14]

_SLOT_KEY = ["booking_date", "slot_no"]
_SLOT_AREA_KEY = [*_SLOT_KEY, "pincode"]


def slot_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings per city, day and half-hour slot, including how many are still unassigned."""
    tables = open_tables(spark, source)
    is_active = ~rules.is_cancelled()
    booking_time = col("booking_time")
    measures = {
        "bookings": count("*"),
        "cancelled": count_if(~is_active),
        "unassigned": count_if(is_active & col("phlebo_id").isNull()),
        "phlebos": count_distinct(when(is_active, col("phlebo_id"))),
    }
    slots = (
        all_bookings(tables)
        .filter(col("booking_date").isNotNull())
        .groupBy(
            "city_id",
            "booking_date",
            when(booking_time >= 0, slot_number(booking_time)).alias("slot_no"),
        )
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumn("slot", slot_label(col("slot_no") * SLOT_SECONDS))
    )
    return links.with_city(slots, tables).select(
        "city_id", "booking_date", "slot", "city_name", *measures
    )


def phlebo_run_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """List each collector's daily visits in order, with the gap since the previous visit.

    Two visits clash if they are less than `VISIT_SECONDS` apart and not at the same address.
    """
    tables = open_tables(spark, source)
    is_assigned = col("phlebo_id").isNotNull()
    visits = _get_scheduled_visits(tables).filter(is_assigned)
    ordered_visits = (
        build_ordered_groups(
            visits.select(
                "id", "phlebo_id", "booking_date", "booking_time", "address_id"
            ),
            ["phlebo_id", "booking_date"],
            ["booking_time", "id"],
            sized_by=all_bookings(tables).filter(is_assigned),
        )
        .with_running_count("visit_no")
        .with_previous("before", struct("booking_time", "address_id"))
    )
    gap = col("booking_time") - col("before.booking_time")
    is_same_address = is_true(col("address_id") == col("before.address_id"))
    hot_keys = links.find_booking_key_skew(all_bookings(tables), "customer_addresses")
    visits_with_address = links.with_address(ordered_visits.rows, tables, hot_keys)
    return links.with_phlebo(visits_with_address, tables).select(
        "id",
        "phlebo_id",
        "phlebo_name",
        "booking_date",
        "booking_time",
        col("visit_no").cast("int"),
        "pincode",
        gap.alias("gap_seconds"),
        (is_true(gap < VISIT_SECONDS) & ~is_same_address).alias("clash"),
    )


def peak_concurrent_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Compute peak concurrent visits per city and day, which is the number of collectors needed.

    Start and end events are pre-aggregated per second, so the running sum over a day sees at most
    one row per second regardless of visit volume.
    """
    city_day_key = ["city_id", "booking_date"]
    event_counts = (
        _get_scheduled_visits(open_tables(spark, source))
        .select(
            *city_day_key, "booking_time", explode(lit([True, False])).alias("is_start")
        )
        .groupBy(
            *city_day_key,
            expr(f"booking_time + if(is_start, 0, {VISIT_SECONDS})").alias("instant"),
        )
        .agg(
            count_if("is_start").alias("starts"),
            count_if(~col("is_start")).alias("ends"),
        )
    )
    running_window = Window.partitionBy(*city_day_key).orderBy("instant")
    return (
        event_counts.withColumn(
            "under_way", F.sum(col("starts") - col("ends")).over(running_window)
        )
        .groupBy(*city_day_key)
        .agg(
            F.sum("starts").alias("visits"),
            F.max("under_way").alias("peak_visits"),
            min_by("instant", struct(-col("under_way"), "instant")).alias("peak_time"),
        )
    )


def phlebo_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Count each collector's early, in-slot and late visits, using the first reported arrival."""
    tables = open_tables(spark, source)
    arrival_events = (
        tables["booking_changes"]
        .filter(~is_delete() & (col("booking_tracking_id") == rules.STAGE_ARRIVED))
        .select(
            "id", "change_id", "changed_at", "phlebo_id", "booking_date", "booking_time"
        )
    )
    midnight = epoch_seconds(col("booking_date").cast("timestamp_ntz"))
    slot_start = midnight + slot_number(col("booking_time")) * SLOT_SECONDS
    arrivals = (
        first_per_group(arrival_events, ["id"], "change_id")
        .filter(all_not_null("phlebo_id", "booking_date") & (col("booking_time") >= 0))
        .withColumn("delay", epoch_seconds(col("changed_at")) - slot_start)
    )
    delay = col("delay")
    measures = {
        "arrivals": F.sum("rows"),
        "early": sum_if(delay < 0, "rows"),
        "in_slot": sum_if(delay.between(0, SLOT_SECONDS - 1), "rows"),
        "late": sum_if(delay >= SLOT_SECONDS, "rows"),
        "median_delay": quantile("delay", Fraction(1, 2)),
    }
    phlebo_stats = (
        cumulative_counts(arrivals, ["phlebo_id"], "delay")
        .groupBy("phlebo_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    return links.with_phlebo(phlebo_stats, tables).select(
        "phlebo_id", "phlebo_name", *measures
    )


def pincode_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize demand, collector count and the top lab for each postal area.

    An area is a six-digit pincode with spaces removed; invalid pincodes are grouped under null.
    """
    tables = open_tables(spark, source)
    normalized_pincode = replace("pincode", lit(" "), lit(""))
    bookings_with_area = links.with_address(all_bookings(tables), tables).withColumn(
        "area", when(normalized_pincode.rlike(r"\A[0-9]{6}\z"), normalized_pincode)
    )
    entity_keys = ["customer_id", "phlebo_id", "lab_id"]
    entity_totals = bookings_with_area.groupingSets(
        [["area", key] for key in entity_keys], "area", *entity_keys
    ).agg(
        (grouping("lab_id") == 0).alias("is_lab"),
        count("*").alias("rows"),
        F.sum("total_paid_amount").alias("paid"),
    )
    booking_count = sum_if(col("is_lab"), "rows")
    has_lab = col("lab_id").isNotNull()
    lab_sort_key = when(has_lab, struct(-col("rows"), "lab_id"))
    return entity_totals.groupBy("area").agg(
        booking_count.alias("bookings"),
        count("customer_id").alias("customers"),
        count("phlebo_id").alias("phlebos"),
        money_total(when(col("is_lab"), col("paid"))).alias("revenue"),
        min_by("lab_id", lab_sort_key).alias("top_lab_id"),
        (F.max(when(has_lab, col("rows"))) / booking_count).alias("top_lab_share"),
    )


def booking_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Count the bookings per city and day already made at each lead time in `PACE_DAYS`."""
    lead_time_counts = [
        struct(
            lit(days).alias("days_ahead"),
            count_if(rules.lead_days() >= days).alias("booked"),
        )
        for days in PACE_DAYS
    ]
    return (
        all_bookings(open_tables(spark, source))
        .filter(all_not_null("booking_date", "created_at"))
        .groupBy("city_id", "booking_date")
        .agg(array(*lead_time_counts).alias("pace"), count("*").alias("final_bookings"))
        .select("city_id", "booking_date", inline("pace"), "final_bookings")
        .withColumn("booked_share", col("booked") / col("final_bookings"))
    )


def assign_phlebos(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Propose a collector for each unassigned live booking dated `run_date` or later.

    A candidate has an archived visit in the booking's pincode and no live visit in its slot. No
    collector is proposed twice in a slot, and a booking stays unassigned only if all of its
    candidates are taken.

    Bookings with the same slot and pincode are interchangeable, so collectors are allocated to
    these groups (one row per group) and then assigned to each group's bookings in id order.
    """
    tables = open_tables(spark, source)
    live_bookings = (
        tables["bookings"]
        .filter(
            ~rules.is_cancelled()
            & (col("booking_date") >= resolve_date(spark, run_date))
        )
        .withColumn("slot_no", slot_number(col("booking_time")))
    )
    unassigned = links.with_address(
        live_bookings.filter("phlebo_id IS NULL AND slot_no >= 0"), tables
    )
    unassigned = materialize(unassigned.select("id", *_SLOT_AREA_KEY), "unassigned")

    past_visits = (
        tables["history_bookings"]
        .filter(~rules.is_cancelled())
        .select("address_id", "phlebo_id")
    )
    # After deduplication, the row count per address is bounded by the number of collectors.
    past_visits = lookup_join(
        past_visits.dropna().distinct(),
        "address_id",
        tables["customer_addresses"],
        {"pincode": "pincode"},
    )
    local_phlebos = _collect_phlebo_ids(
        past_visits.filter(col("pincode") != ""), ["pincode"], "local", tables
    )
    busy_phlebos = _collect_phlebo_ids(live_bookings, _SLOT_KEY, "busy", tables)
    available_ids = coalesce(array_except("local", "busy"), "local")
    requests = (
        unassigned.groupBy(*_SLOT_AREA_KEY)
        .agg(count("*").alias("wanted"))
        .transform(join_back, local_phlebos, ["pincode"])
        .transform(join_back, busy_phlebos, _SLOT_KEY, "left")
        .select(*_SLOT_AREA_KEY, "wanted", available_ids.alias("choices"))
    )
    allocations = allocate_resources(
        requests, pool=_SLOT_KEY, request=["pincode"]
    ).select(
        *_SLOT_AREA_KEY, size("choices").cast("bigint").alias("candidates"), "allotted"
    )
    ranked_bookings = build_ordered_groups(
        unassigned, _SLOT_AREA_KEY, ["id"]
    ).with_running_count("place")
    allocation_index = when(col("place") <= size("allotted"), col("place")).cast("int")
    return join_back(ranked_bookings.rows, allocations, _SLOT_AREA_KEY, "left").select(
        "id",
        *_SLOT_AREA_KEY,
        or_zero("candidates").alias("candidates"),
        try_element_at("allotted", allocation_index).alias("phlebo_id"),
    )


def _get_scheduled_visits(tables: Tables) -> DataFrame:
    """Return the deduplicated, non-cancelled bookings that have both a date and a time."""
    is_scheduled = all_not_null("booking_date", "booking_time")
    return unique_bookings(tables).filter(is_scheduled & ~rules.is_cancelled())


def _collect_phlebo_ids(
    visits: DataFrame, keys: list[str], name: str, tables: Tables
) -> DataFrame:
    """Collect each group's sorted collector ids, limited to the roster to bound the array size."""
    roster = tables.lookup("phlebos").select(col("id").alias("phlebo_id"))
    return (
        visits.join(roster, "phlebo_id", "left_semi")
        .groupBy(*keys)
        .agg(sort_array(collect_set("phlebo_id")).alias(name))
    )
