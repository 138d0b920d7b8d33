"""Test catalogue analytics: revenue, city rankings, demographics, retests and title matching."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    get,
    inline,
    lit,
    lower,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from vialflow.functions.clock import age_band, resolve_date
from vialflow.functions.nulls import all_not_null
from vialflow.functions.numbers import from_cents, or_zero, truncating_div, to_cents
from vialflow.functions.rules import is_cancelled
from vialflow.functions.text import normalize_text, non_empty
from vialflow.operators.edit_distance import match_within_edit_distance
from vialflow.operators.joins import join_back, lookup_join
from vialflow.operators.ordered import first_per_group
from vialflow.plans import links
from vialflow.plans.bookings import (
    BOOKING_KEY,
    PATIENT_KEY,
    all_bookings,
    all_test_rows,
    unique_bookings,
)
from vialflow.sources.tables import Source, open_tables


def revenue_by_test(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue per catalogue entry, splitting each booking across its distinct tests.

    Allocations are whole cents and the remainder goes to the test with the smallest id, so totals
    reconcile exactly. Revenue with no catalogue entry is aggregated under a null `master_id`.
    """
    tables = open_tables(spark, source)
    distinct_tests = (
        all_test_rows(tables).filter(all_not_null("id", "test_id")).distinct()
    )
    # Only catalogued tests have a master, so the array size is bounded by the catalogue.
    baskets = (
        links.with_test_details(distinct_tests, tables)
        .groupBy(*BOOKING_KEY)
        .agg(
            count("*").alias("tests"),
            sort_array(collect_list("master_id")).alias("masters"),
            min_by("master_id", "test_id").alias("first_master"),
        )
    )
    revenue_by_master = (
        all_bookings(tables)
        .join(baskets, BOOKING_KEY, "left")
        # Treat a booking without tests as having a single uncatalogued test.
        .select(
            to_cents(or_zero("total_paid_amount")).alias("paid"),
            coalesce("tests", lit(1)).alias("tests"),
            coalesce("masters", array()).alias("masters"),
            "first_master",
        )
        .select(inline(_revenue_allocations()))
        .groupBy("master_id")
        .agg(
            count_if("counts").alias("bookings"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
        .filter(col("bookings") > 0)
    )
    catalogue = tables["tests_and_packages_masters"]
    return lookup_join(
        revenue_by_master, "master_id", catalogue, {"master_name": "name"}
    ).select("master_id", "master_name", "bookings", "revenue")


def _revenue_allocations() -> Column:
    """Split a booking's `paid` cents into an array of (`master_id`, `cents`, `counts`) structs.

    There is one element per catalogued test, one for all uncatalogued tests combined, and one for
    the remainder. `counts` flags the elements that add to the master's booking count.
    """
    cents_per_test = truncating_div(col("paid"), col("tests"))
    unmatched_count = col("tests") - size("masters")

    def build_allocation(
        master_id: Column, cents: Column, is_counted: Column
    ) -> Column:
        return struct(
            master_id.alias("master_id"),
            cents.alias("cents"),
            is_counted.alias("counts"),
        )

    def allocate_to_master(master_id: Column, index: Column) -> Column:
        return build_allocation(
            master_id, cents_per_test, ~master_id.eqNullSafe(get("masters", index - 1))
        )

    unmatched = build_allocation(
        lit(None), cents_per_test * unmatched_count, unmatched_count > 0
    )
    remainder = build_allocation(
        col("first_master"), col("paid") % col("tests"), lit(False)
    )
    return concat(transform("masters", allocate_to_master), array(unmatched, remainder))


def top_tests_by_city(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Rank each city's most booked tests, grouped by their lower-cased names in the report."""
    tables = open_tables(spark, source)
    bookings = all_bookings(tables)
    test_names = (
        links.with_test_details(all_test_rows(tables), tables)
        .filter(col("test_name") != "")
        .groupBy(*BOOKING_KEY)
        .agg(collect_set(lower("test_name")).alias("names"))
    )
    rank_window = Window.partitionBy("city_id").orderBy(desc("bookings"), "test_name")
    top_tests = (
        bookings.join(test_names, BOOKING_KEY)
        .select("city_id", explode("names").alias("test_name"))
        .groupBy("city_id", "test_name")
        .agg(count("*").alias("bookings"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    city_totals = bookings.groupBy("city_id").agg(count("*").alias("city_bookings"))
    return join_back(
        top_tests, links.with_city(city_totals, tables), ["city_id"]
    ).select(
        "city_id",
        "place",
        "city_name",
        "test_name",
        "bookings",
        (col("bookings") / col("city_bookings")).alias("booking_share"),
    )


def demographics_by_test(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Count bookings and patients by catalogue entry, gender and ten-year age band on `run_date`."""
    tables = open_tables(spark, source)
    run_date = resolve_date(spark, run_date)
    bookings = all_bookings(tables)
    patient_age_band = age_band(col("patient_dob"), run_date)
    hot_keys = links.find_booking_key_skew(
        bookings, "customers", "customer_family_members"
    )
    return (
        links.with_patient(links.with_masters(bookings, tables), tables, hot_keys)
        .withColumns(
            {"gender": non_empty(lower("patient_gender")), "age_band": patient_age_band}
        )
        .withColumn("master_id", explode("masters"))
        .groupBy("master_id", "gender", "age_band")
        .agg(
            count("*").alias("bookings"), count_distinct(*PATIENT_KEY).alias("patients")
        )
    )


def retest_reminders(
    spark: SparkSession,
    source: Source,
    run_date: date | None = None,
    min_visits: int = 3,
) -> DataFrame:
    """Find patients who take a test regularly and are due for a retest by `run_date`.

    The retest interval is the lower median of the days between visits. Each patient's set of dates
    is partially aggregated before the shuffle and holds at most one entry per calendar day.
    """
    tables = open_tables(spark, source)
    is_visit = all_not_null(*PATIENT_KEY, "booking_date") & ~is_cancelled()
    recurring_tests = (
        links.with_masters(unique_bookings(tables).filter(is_visit), tables)
        .withColumn("master_id", explode("masters"))
        .groupBy(*PATIENT_KEY, "master_id")
        .agg(sort_array(collect_set("booking_date")).alias("dates"))
        .filter(size("dates") >= min_visits)
    )
    gap_count = size("dates") - 1
    gaps = zip_with(
        F.slice("dates", 2, gap_count), F.slice("dates", 1, gap_count), datediff
    )
    measures = {
        "visits": size("dates").cast("bigint"),
        "last_date": array_max("dates"),
        "usual_gap_days": get(
            sort_array(gaps), truncating_div(gap_count - 1, 2).cast("int")
        ),
    }
    due_retests = (
        recurring_tests.withColumns(measures)
        .withColumn("due_date", date_add("last_date", "usual_gap_days"))
        .filter(col("due_date") <= resolve_date(spark, run_date))
    )
    hot_keys = links.find_booking_key_skew(all_bookings(tables), "customers")
    return links.with_customer(due_retests, tables, hot_keys).select(
        *PATIENT_KEY, "master_id", "mobile_number", *measures, "due_date"
    )


def catalogue_title_matching(
    spark: SparkSession, source: Source, max_distance: int = 3
) -> DataFrame:
    """Fuzzy-match each uncatalogued lab test's title to the nearest entry name by edit distance.

    `test_rows` is the number of booked tests the match would affect.
    """
    tables = open_tables(spark, source)
    unmatched_tests = (
        links.with_master(tables["lab_tests"], tables)
        .filter(col("master_id").isNull())
        .select(
            col("id").alias("test_id"), "title", normalize_text("title").alias("text")
        )
    )
    master_names = (
        tables["tests_and_packages_masters"]
        .groupBy(normalize_text("name").alias("name"))
        .agg(F.min("id").alias("master_id"))
    )
    candidates = (
        match_within_edit_distance(unmatched_tests, master_names, max_distance)
        .join(master_names, "name")
        .drop("name")
    )
    best_matches = first_per_group(
        candidates, ["text"], struct("distance", "master_id")
    )
    usage_counts = (
        all_test_rows(tables).groupBy("test_id").agg(count("*").alias("test_rows"))
    )
    return (
        unmatched_tests.join(best_matches, "text", "left")
        .join(usage_counts, "test_id", "left")
        .fillna(0, "test_rows")
        .select("test_id", "title", "master_id", "distance", "test_rows")
    )
