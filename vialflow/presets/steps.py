"""Presets that run each report step in isolation over all bookings, to debug unexpected values.

Each step returns its input columns alongside its output columns. Steps call the same functions as
the report, so the two stay consistent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, lit

from vialflow.functions import cells, clock, rules, text
from vialflow.jobs.refresh import publish_sheet, read_report
from vialflow.plans import links
from vialflow.plans.bookings import (
    BOOKING_KEY,
    all_bookings,
    all_test_rows,
    upcoming_bookings,
)
from vialflow.plans.report import REPORT_DURATIONS, REPORT_ORDER, build_report_rows
from vialflow.presets import RUN_DATE
from vialflow.sinks.dataset import publish_table
from vialflow.sinks.sheet import format_cells
from vialflow.sources.tables import Tables, open_tables
from vialflow.storage import new_scratch_path

JoinStep = Callable[[DataFrame, Tables], DataFrame]


# Row selection and sorting


def union_history_live(spark: SparkSession, folder: str) -> DataFrame:
    return _bookings(spark, folder)


def date_window(spark: SparkSession, folder: str) -> DataFrame:
    return upcoming_bookings(open_tables(spark, folder), RUN_DATE)


def sort_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(_bookings(spark, folder), "booking_date").orderBy(
        REPORT_ORDER
    )


# Joins


def join_tests(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(
        _bookings(spark, folder, links.with_test_rows), "test_id"
    )


def join_promocode(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(
        _bookings(spark, folder, links.with_promo_category), "promocode", "category_id"
    )


def join_promo_category(spark: SparkSession, folder: str) -> DataFrame:
    df = _bookings(spark, folder, links.with_promo_category, links.with_category_name)
    return _select_with_booking_key(df, "category_id", "category_name")


def join_phlebo(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(
        _bookings(spark, folder, links.with_phlebo), "phlebo_id", "phlebo_name"
    )


def join_city(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(
        _bookings(spark, folder, links.with_city), "city_id", "city_name"
    )


def join_customer(spark: SparkSession, folder: str) -> DataFrame:
    df = _bookings(spark, folder, links.with_customer)
    return _select_with_booking_key(
        df, "customer_id", "mobile_number", "holder_name", "holder_gender", "holder_dob"
    )


def join_family_member(spark: SparkSession, folder: str) -> DataFrame:
    df = _bookings(spark, folder, links.with_relative)
    return _select_with_booking_key(
        df, "family_member_id", "relative_name", "relative_gender", "relative_dob"
    )


def join_address(spark: SparkSession, folder: str) -> DataFrame:
    df = _bookings(spark, folder, links.with_address)
    return _select_with_booking_key(df, "address_id", "pincode", "complete_address")


def join_lab(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(
        _bookings(spark, folder, links.with_lab), "lab_id", "lab_name"
    )


def join_lab_branch(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(
        _bookings(spark, folder, links.with_lab_branch), "lab_branch_id", "branch_known"
    )


def join_creator(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(
        _bookings(spark, folder, links.with_creator), "booking_by_id", "created_by_name"
    )


def join_lab_test(spark: SparkSession, folder: str) -> DataFrame:
    tables = open_tables(spark, folder)
    return links.with_lab_test(all_test_rows(tables), tables)


def join_test_master(spark: SparkSession, folder: str) -> DataFrame:
    return links.with_master(join_lab_test(spark, folder), open_tables(spark, folder))


# Business rules


def patient_attributes(spark: SparkSession, folder: str) -> DataFrame:
    age = clock.age_years(col("patient_dob"), RUN_DATE)
    df = _bookings(spark, folder, links.with_patient)
    return _select_with_booking_key(
        df, "family_member_id", "patient_name", "patient_gender", age=age
    )


def customer_type(spark: SparkSession, folder: str) -> DataFrame:
    df = _bookings(spark, folder)
    return _select_with_booking_key(
        df, "booking_admin_type", customer_type=rules.customer_type()
    )


def booking_stage(spark: SparkSession, folder: str) -> DataFrame:
    df = _bookings(spark, folder)
    return _select_with_booking_key(
        df, "booking_tracking_id", booking_stage=rules.booking_stage()
    )


def channel(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(
        _bookings(spark, folder, links.with_channel), *rules.CHANNEL_COLUMNS, "channel"
    )


def booked_test_name(spark: SparkSession, folder: str) -> DataFrame:
    df = join_test_master(spark, folder)
    return _select_with_booking_key(
        df, "test_id", "title", "master_name", test_name=rules.booked_test_name()
    )


def booked_test_type(spark: SparkSession, folder: str) -> DataFrame:
    df = join_test_master(spark, folder)
    input_cols = ["test_id", "title", "lab_type", "master_type"]
    return _select_with_booking_key(df, *input_cols, test_type=rules.booked_test_type())


def lab_mrp(spark: SparkSession, folder: str) -> DataFrame:
    df = _bookings(spark, folder)
    return _select_with_booking_key(
        df, "total_actual_amount", "discount_amount", lab_mrp=rules.lab_mrp()
    )


# Aggregating test rows into lists


def collapse_by_booking(spark: SparkSession, folder: str) -> DataFrame:
    tables = open_tables(spark, folder)
    return links.with_test_lists(all_bookings(tables), all_test_rows(tables), tables)


def listed_test_names(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(collapse_by_booking(spark, folder), "tests")


def listed_test_types(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(collapse_by_booking(spark, folder), "tests_type")


# Times, dates and names


def time_parts(spark: SparkSession, folder: str) -> DataFrame:
    hour, minute = clock.time_parts(col("booking_time"))
    return _select_with_booking_key(
        _bookings(spark, folder), "booking_time", hour=hour, minute=minute
    )


def time_add(spark: SparkSession, folder: str) -> DataFrame:
    next_slot = clock.time_add(col("booking_time"), clock.SLOT_MINUTES)
    return _select_with_booking_key(
        _bookings(spark, folder), "booking_time", one_slot_later=next_slot
    )


def minute_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(
        time_parts(spark, folder), "minute", bucket=clock.minute_bucket(col("minute"))
    )


def zero_pad(spark: SparkSession, folder: str) -> DataFrame:
    return _select_with_booking_key(
        time_parts(spark, folder), "hour", padded=text.zero_pad(col("hour"))
    )


def slot_label(spark: SparkSession, folder: str) -> DataFrame:
    slot = clock.slot_label(col("booking_time"))
    return _select_with_booking_key(_bookings(spark, folder), "booking_time", slot=slot)


def run_date(spark: SparkSession, folder: str) -> DataFrame:
    today = lit(clock.resolve_date(spark, RUN_DATE))
    days_ahead = datediff("booking_date", today)
    return _select_with_booking_key(
        _bookings(spark, folder), "booking_date", run_date=today, days_ahead=days_ahead
    )


def date_shift(spark: SparkSession, folder: str) -> DataFrame:
    next_day = clock.date_shift(col("booking_date"), 1)
    return _select_with_booking_key(
        _bookings(spark, folder), "booking_date", next_day=next_day
    )


def full_name(spark: SparkSession, folder: str) -> DataFrame:
    customers = open_tables(spark, folder)["customers"]
    return customers.select(
        "id", "first_name", "last_name", text.full_name().alias("name")
    )


def age_years(spark: SparkSession, folder: str) -> DataFrame:
    customers = open_tables(spark, folder)["customers"]
    return customers.select(
        "id", "dob", clock.age_years(col("dob"), RUN_DATE).alias("age")
    )


# Formatting and publishing


def format_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    cell = cells.format_timestamp(col("created_at"))
    return _select_with_booking_key(_bookings(spark, folder), "created_at", cell=cell)


def format_date(spark: SparkSession, folder: str) -> DataFrame:
    cell = cells.format_date(col("booking_date"))
    return _select_with_booking_key(_bookings(spark, folder), "booking_date", cell=cell)


def format_duration(spark: SparkSession, folder: str) -> DataFrame:
    cell = cells.format_duration(col("booking_time"))
    return _select_with_booking_key(_bookings(spark, folder), "booking_time", cell=cell)


def blank_nulls(spark: SparkSession, folder: str) -> DataFrame:
    mixed_type_cols = ["phlebo_id", "booking_date", "booking_note", "redeem_coin"]
    filled_cols = {name: cells.null_to_empty(col(name)) for name in mixed_type_cols}
    return _select_with_booking_key(_bookings(spark, folder), **filled_cols)


def report_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report columns for all bookings, with no date filter."""
    tables = open_tables(spark, folder)
    return build_report_rows(all_bookings(tables), tables, RUN_DATE, leading=[])


def format_for_export(spark: SparkSession, folder: str) -> DataFrame:
    return format_cells(report_projection(spark, folder), REPORT_DURATIONS)


def headed_export(spark: SparkSession, folder: str) -> DataFrame:
    target = new_scratch_path(spark, "export")
    publish_sheet(report_projection(spark, folder), target)
    return read_report(spark, target)


def exported_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count reported by an export alongside the row count read back from it."""
    target = new_scratch_path(spark, "export")
    sheet = publish_sheet(report_projection(spark, folder), target)
    return read_report(spark, target).agg(
        lit(sheet.rows).cast("bigint").alias("rows_reported"),
        count("*").alias("rows_found"),
    )


def snapshot_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the archive table, then overwrite it with the live table, leaving only live rows."""
    tables = open_tables(spark, folder)
    target = new_scratch_path(spark, "snapshot")
    publish_table(tables["history_bookings"], target)
    return publish_table(tables["bookings"], target)


def _bookings(spark: SparkSession, folder: str, *followed: JoinStep) -> DataFrame:
    tables = open_tables(spark, folder)
    df = all_bookings(tables)
    for join_step in followed:
        df = join_step(df, tables)
    return df


def _select_with_booking_key(
    rows: DataFrame, *columns: str, **derived_cols: Column
) -> DataFrame:
    aliased_cols = [expr.alias(name) for name, expr in derived_cols.items()]
    return rows.select(*BOOKING_KEY, *columns, *aliased_cols)
