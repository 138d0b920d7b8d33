import re
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    get_final_plan,
    make_records,
    collect_rows,
    get_shuffle_stats,
    write_tables,
)
from vialflow.jobs.layout import lay_out_tables
from vialflow.plans.bookings import all_test_rows, unique_bookings, upcoming_bookings
from vialflow.plans.report import booking_channels, booking_report
from vialflow.plans.window import store_window
from vialflow.presets import RUN_DATE
from vialflow.sources.tables import open_tables

SALTED_JOIN_PATTERN = r"Join\S* \[_link#\w+, _salt#"


@pytest.fixture(scope="module")
def worked_example(tmp_path_factory):
    """People and numbers made up for the test."""

    def make_bookings(*rows):
        columns = "id booking_date booking_time family_member_id booking_by total_admin_commission"
        common_fields = {
            "customer_id": 1,
            "fixed_admin_commission": 50,
            "booking_by_id": 4,
        }
        return [
            row | common_fields for row in make_records(f"{columns} promocode", *rows)
        ]

    return write_tables(
        tmp_path_factory.mktemp("example"),
        customers=make_records(
            "id first_name last_name gender dob mobile_number",
            (1, "Ada", "Stone", "female", "2000-02-29", "0000000001"),
        ),
        customer_family_members=make_records(
            "id first_name last_name gender dob",
            (7, "Ben", "Stone", "male", "2010-02-28"),
            (8, "Cy", None, "male", None),
        ),
        promocodes=make_records(
            "promocode promocode_category",
            ("SAVE", 1),
            ("save", 2),
            ("PLAIN", None),
            ("LOST", 99),
        ),
        lookups=make_records(
            "kind id name first_name last_name",
            ("promocode_categories", 1, "Social", None, None),
            ("promocode_categories", 2, "Print", None, None),
            ("manages", 4, None, "Di", "Marsh"),
        ),
        tests_and_packages_masters=make_records(
            "id name type", (1, "Lipid Panel", "package")
        ),
        lab_tests=make_records(
            "id title type test_and_package_id",
            (1, "CBC", "test", 1),
            (2, None, "test", 1),
            (3, "TSH", None, 1),
            (4, "cbc", "test", 1),
        ),
        history_booking_tests=make_records("booking_id test_id", (1, 3)),
        booking_tests=make_records(
            "booking_id test_id",
            (1, 1),
            (1, 1),
            (1, 2),
            (2, 1),
            (2, 4),
            (4, 99),
            (5, 2),
        ),
        history_bookings=make_bookings(
            (1, "2023-02-28", 34199, 0, "customer", 50, None)
        ),
        bookings=make_bookings(
            (1, "2023-02-28", 34200, 7, "lab", 50, "PLAIN"),
            (2, "2023-03-01", 85500, 8, "Admin", 50, "UNKNOWN"),
            (3, "2023-02-28", None, None, "admin", None, None),
            (4, "2023-03-01", 0, 99, "lab", 75, None),
            (5, "2023-03-01", 43200, 0, "customer", 50, "Save"),
            (6, "2023-03-01", 46799, 0, "customer", 50, "LOST"),
            (7, "2023-02-27", 36000, 0, "customer", 50, None),
            (8, "2023-03-02", 36000, 0, "customer", 50, None),
            (9, None, 36000, 0, "customer", 50, None),
        ),
    )


def test_report_returns_expected_rows_in_order(spark, worked_example):
    report_df = booking_report(spark, worked_example, date(2023, 2, 28))
    columns = [
        "id",
        "slot",
        "customer_name",
        "customer_age",
        "channel",
        "tests",
        "tests_type",
    ]
    assert collect_rows(report_df, *columns) == [
        (1, "09:00 - 09:30", "Ada Stone", 22, "Organic Lead", "TSH", None),
        (
            1,
            "09:30 - 10:00",
            "Ben Stone",
            13,
            "Lab Lead",
            "CBC, Lipid Panel",
            "package, test",
        ),
        (3, None, None, None, "Organic Lead by Admin", None, None),
        (2, "23:30 - 24:00", None, None, "Lab Lead by Admin", "CBC", "test"),
        (4, "00:00 - 00:30", None, None, None, None, None),
        (5, "12:00 - 12:30", "Ada Stone", 22, "Social", "Lipid Panel", "package"),
        (6, "12:30 - 13:00", "Ada Stone", 22, None, None, None),
    ]


def test_mobile_number_and_creator_are_set_regardless_of_patient_or_booking_by(
    spark, worked_example
):
    report_df = booking_report(spark, worked_example, date(2023, 2, 28))
    assert set(collect_rows(report_df, "mobile_number", "created_by_name")) == {
        ("0000000001", "Di Marsh")
    }


def test_days_ahead_extends_date_window(spark, worked_example):
    report_df = booking_report(spark, worked_example, date(2023, 2, 27), days_ahead=3)
    assert [booking_id for (booking_id,) in collect_rows(report_df, "id")] == [
        7,
        1,
        1,
        3,
        2,
        4,
        5,
        6,
        8,
    ]


def test_run_date_defaults_to_today_and_brand_is_configurable(spark, tmp_path):
    today = datetime.now(ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))).date()
    # Tomorrow stays in the window even if midnight passes during the test.
    rows = [(offset, today + timedelta(offset), 1) for offset in (-1, 1, 3)]
    source = write_tables(
        tmp_path, bookings=make_records("id booking_date booking_admin_type", *rows)
    )
    report_df = booking_report(spark, source, brand="Acme")
    assert collect_rows(report_df, "id", "customer_type") == [(1, "P1 - Acme New")]


def test_window_filters_are_pushed_down_and_plan_avoids_python_and_cross_joins(
    spark, sample, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(booking_report(spark, sample, RUN_DATE))
    plan += get_final_plan(upcoming_bookings(open_tables(spark, sample), RUN_DATE))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    booking_scans = [scan for scan in scans if "bookings.parquet" in scan]
    test_scans = [scan for scan in scans if "booking_tests.parquet" in scan]
    assert booking_scans and all(
        "GreaterThanOrEqual(booking_date,2025-02-28)" in s for s in booking_scans
    )
    assert test_scans and all(
        re.search(r"GreaterThanOrEqual\(booking_id,\d", s) for s in test_scans
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


def test_avoids_full_table_shuffles_with_old_id_in_window(spark, tmp_path, configure):
    def make_bookings(ids):
        key_columns = ("id", "customer_id", "family_member_id", "address_id")
        date_by_id = {1: RUN_DATE, 2500: RUN_DATE, 5000: RUN_DATE}
        return [
            dict.fromkeys(key_columns, n)
            | {"booking_date": date_by_id.get(n, "2024-01-01")}
            for n in ids
        ]

    archived_ids = range(1, 4000)
    live_ids = range(4000, 5001)
    id_records = [{"id": n} for n in range(1, 5001)]
    source = write_tables(
        tmp_path,
        history_bookings=make_bookings(archived_ids),
        bookings=make_bookings(live_ids),
        history_booking_tests=[
            {"booking_id": n, "test_id": n} for n in [*archived_ids, 5000]
        ]
        * 2,
        booking_tests=[{"booking_id": n, "test_id": n} for n in live_ids] * 2,
        customers=id_records,
        customer_family_members=id_records,
        customer_addresses=id_records,
        lab_tests=id_records[:5],
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    shuffles = get_shuffle_stats(booking_report(spark, source, RUN_DATE))
    shuffled_columns = {column for columns, _ in shuffles for column in columns}
    assert {"mobile_number", "relative_name", "pincode", "test_id"} <= shuffled_columns
    assert max(row_count for _, row_count in shuffles) < 20
    tables = open_tables(spark, source)
    window = store_window(upcoming_bookings(tables, RUN_DATE), tables)
    assert all_test_rows(window.tables).count() == 6


def test_unused_columns_are_pruned(spark, sample):
    assert "booking_note" not in get_final_plan(booking_channels(spark, sample))


def test_hot_keys_are_salted_when_broadcast_is_disabled(spark, sample, configure):
    full_range_kwargs = {"run_date": date(2023, 1, 1), "days_ahead": 1000}
    expected = collect_rows(booking_report(spark, sample, **full_range_kwargs))
    configure(LARGE_SCALE_CONF)
    report_df = booking_report(spark, sample, **full_range_kwargs)
    plan = get_final_plan(report_df)
    assert all(
        "_word" in line for line in plan.splitlines() if "BroadcastHashJoin" in line
    )
    assert len(re.findall(SALTED_JOIN_PATTERN, plan)) == 3
    assert collect_rows(report_df) == expected


def test_bucketed_tables_join_without_shuffle_and_hot_keys_are_still_salted(
    spark, sample, target, configure
):
    source = lay_out_tables(spark, sample, "bucketed_sample", target)
    configure(LARGE_SCALE_CONF)
    assert "Exchange" not in get_final_plan(unique_bookings(open_tables(spark, source)))
    plan = get_final_plan(
        booking_report(spark, source, date(2023, 1, 1), days_ahead=1000)
    )
    for table in ("customers", "customer_family_members", "customer_addresses"):
        assert re.search(rf"bucketed_sample.{table}\[.*Bucketed: true", plan)
    assert len(re.findall(SALTED_JOIN_PATTERN, plan)) == 3
