"""The booking report: patients, time slots, tests and amounts for today's and tomorrow's visits."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from vialflow.functions import rules
from vialflow.functions.clock import age_years, resolve_date, slot_label
from vialflow.operators.profile import profile_columns
from vialflow.plans import links
from vialflow.plans.bookings import all_bookings, all_test_rows, upcoming_bookings
from vialflow.plans.window import store_window
from vialflow.sources.schemas import REPORT_TABLES
from vialflow.sources.tables import Source, Tables, open_tables

# Report columns in output order, mapped to their headers in the published sheet.
REPORT_HEADERS = {
    "id": "Booking Id",
    "booking_date": "Booking Date",
    "booking_time": "Booking Time",
    "created_at": "Created Date",
    "slot": "Booking Slot",
    "mobile_number": "Mobile Number",
    "customer_gender": "Gender",
    "customer_age": "Age",
    "booking_by": "Booking By",
    "created_by_name": "Created by Name",
    "customer_type": "Customer Type",
    "booking_stage": "Booking Stage",
    "status": "Status",
    "booking_status": "Booking Status",
    "promocode": "Promocode",
    "channel": "Channel",
    "lab_name": "Lab",
    "city_name": "City",
    "tests": "Tests",
    "tests_type": "Tests Type",
    "phlebo_name": "Phlebo Name",
    "pincode": "Pincode",
    "complete_address": "Complete Address",
    "customer_name": "Customer Name",
    "booking_note": "Booking Note",
    "total_actual_amount": "Actual Amount",
    "discount_amount": "Lab Discount",
    "lab_mrp": "Lab MRP",
    "promocode_discount_amount": "Promocode Discount",
    "redeem_coin": "Coins Discount",
    "total_paid_amount": "Revenue",
}
REPORT_DURATIONS = ["booking_time"]

# Also sorting by id makes the order deterministic and spreads a skewed date over many partitions.
REPORT_ORDER = ["booking_date", "id", "source"]


def build_report_rows(
    bookings: DataFrame,
    tables: Tables,
    age_as_of: Column | date,
    *,
    test_rows: DataFrame | None = None,
    hot: links.SkewedKeysByTable | None = None,
    leading: Sequence[str] = ("source",),
    brand: str = rules.DEFAULT_BRAND,
) -> DataFrame:
    """Build one report row per booking, unsorted, with the `leading` booking columns first.

    Reads all test rows unless `test_rows` is given, and computes key skew unless `hot` is given,
    as it is by `build_window_report_rows` for a small subset of the bookings. Such a subset is
    joined to each table in turn, which takes the fewest stages. For the full dataset that would
    reshuffle the bookings for every table, so only their key columns go through those joins.
    """
    test_rows = all_test_rows(tables) if test_rows is None else test_rows
    if hot:
        enriched_df = links.with_test_lists(bookings, test_rows, tables)
        enriched_df = links.with_address(
            links.with_patient(enriched_df, tables, hot), tables, hot
        )
    else:
        enriched_df = links.with_large_dimensions(
            bookings, test_rows, tables, links.find_booking_key_skew(bookings)
        )
    enriched_df = (
        links.with_channel(enriched_df, tables)
        .transform(links.with_city, tables)
        .transform(links.with_lab, tables)
        .transform(links.with_phlebo, tables)
        .transform(links.with_creator, tables)
    )
    derived_cols = {
        "slot": slot_label(col("booking_time")),
        "customer_name": col("patient_name"),
        "customer_gender": col("patient_gender"),
        "customer_age": age_years(col("patient_dob"), age_as_of),
        "customer_type": rules.customer_type(brand),
        "booking_stage": rules.booking_stage(),
        "lab_mrp": rules.lab_mrp(),
    }
    return enriched_df.withColumns(derived_cols).select(*leading, *REPORT_HEADERS)


def build_window_report_rows(
    bookings: DataFrame, tables: Tables, age_as_of: Column | date, **options: Any
) -> DataFrame:
    """Run `build_report_rows` for a short date window, at a cost that scales with its bookings."""
    window = store_window(bookings, tables)
    return build_report_rows(
        window.bookings, window.tables, age_as_of, hot=window.hot, **options
    )


def open_report_tables(tables: Tables, first: date, days_ahead: int = 1) -> Tables:
    """Open and validate all the tables that the report needs for this date range up front."""
    window_tables = tables.between(first, first + timedelta(days_ahead))
    window_tables.require(REPORT_TABLES)
    return window_tables


def booking_report(
    spark: SparkSession,
    source: Source,
    run_date: date | None = None,
    days_ahead: int = 1,
    brand: str = rules.DEFAULT_BRAND,
) -> DataFrame:
    """Return today's and tomorrow's live and archived bookings, of any status, sorted by date.

    `run_date` overrides the current date for both the report window and the patients' ages.
    """
    run_date = resolve_date(spark, run_date)
    tables = open_report_tables(open_tables(spark, source), run_date, days_ahead)
    bookings = upcoming_bookings(tables, run_date, days_ahead)
    report_df = build_window_report_rows(bookings, tables, run_date, brand=brand)
    return report_df.orderBy(REPORT_ORDER).drop("source")


def booked_test_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per booked test: the detail that the report aggregates into lists.

    A booking without tests still gets one row, so that row counts do not miss it.
    """
    tables = open_tables(spark, source)
    bookings = all_bookings(tables).select("source", "id", "booking_date", "lab_id")
    return links.with_test_details(links.with_test_rows(bookings, tables), tables)


def booking_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking's marketing channel and the number of the rule that assigned it."""
    tables = open_tables(spark, source)
    return links.with_channel(all_bookings(tables), tables).select(
        "source", "id", "category_id", rules.channel_rule().alias("rule_no"), "channel"
    )


def report_column_profile(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Profile each report column's missing values, cardinality and length, per booking source."""
    tables = open_tables(spark, source)
    report_df = build_report_rows(
        all_bookings(tables), tables, resolve_date(spark, run_date)
    )
    return profile_columns(report_df, by=["source"])
