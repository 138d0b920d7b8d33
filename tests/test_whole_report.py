"""Tests that the full-history report shuffles each booking once. All personal data is synthetic."""

import re

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_final_plan,
    make_records,
    collect_rows,
    get_shuffle_stats,
    write_tables,
)
from vialflow.operators.skew import GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from vialflow.plans.bookings import all_bookings
from vialflow.plans.report import build_report_rows
from vialflow.presets import RUN_DATE, steps
from vialflow.sources.tables import ParquetTables

DIMENSION_TABLES = ("lab_tests", "tests_and_packages_masters", "promocodes", "lookups")


class BroadcastDimensionTables(ParquetTables):
    """Parquet source that always broadcasts the dimension tables that don't grow with bookings."""

    def _read(self, name):
        df = super()._read(name)
        return df.hint("broadcast") if name in DIMENSION_TABLES else df


def make_linked_tables(spark, directory, *bookings):
    source = write_tables(
        directory,
        bookings=make_records(
            "id customer_id family_member_id address_id booking_note", *bookings
        ),
        booking_tests=make_records("booking_id test_id", (1, 7), (None, 7)),
        lab_tests=make_records("id title", (7, "CBC")),
        customers=make_records(
            "id first_name last_name", (1, "Ada", "Stone"), (2, "Di", "Marsh")
        ),
        customer_family_members=make_records(
            "id first_name last_name", (3, "Ben", "Stone")
        ),
        customer_addresses=make_records("id pincode", (4, "000004"), (5, "000005")),
    )
    return BroadcastDimensionTables(spark, source)


def count_shuffles_by_column(df, *columns):
    shuffles = get_shuffle_stats(df)
    return [
        sum(column in shuffled_columns for shuffled_columns, _ in shuffles)
        for column in columns
    ]


def test_bookings_are_shuffled_once_across_large_table_joins(
    spark, tmp_path, configure
):
    configure(LARGE_SCALE_CONF)
    tables = make_linked_tables(spark, tmp_path, (1, 1, 0, 4, "a"), (2, 2, 3, 5, "b"))
    report_df = build_report_rows(all_bookings(tables), tables, RUN_DATE)
    assert count_shuffles_by_column(report_df, "booking_note", "tests") == [1, 0]


def test_duplicate_and_null_booking_ids_join_to_correct_patients(
    spark, tmp_path, configure
):
    configure(LARGE_SCALE_CONF)
    duplicate_row = (1, 1, 0, 4, "a")
    other_rows = [
        (1, 2, 3, 5, "b"),
        (None, 2, 0, 4, "c"),
        (None, None, None, None, "d"),
    ]
    tables = make_linked_tables(
        spark, tmp_path, duplicate_row, duplicate_row, *other_rows
    )
    report_df = build_report_rows(all_bookings(tables), tables, RUN_DATE)
    assert_same_rows(
        collect_rows(
            report_df,
            "source",
            "id",
            "booking_note",
            "customer_name",
            "pincode",
            "tests",
        ),
        [
            ("live", 1, "a", "Ada Stone", "000004", "CBC"),
            ("live", 1, "a", "Ada Stone", "000004", "CBC"),
            ("live", 1, "b", "Ben Stone", "000005", "CBC"),
            ("live", None, "c", "Di Marsh", "000004", None),
            ("live", None, "d", None, None, None),
        ],
    )


@pytest.fixture
def exported_shuffles(monkeypatch, configure):
    """Record how many times bookings are shuffled for each published sheet."""
    configure(LARGE_SCALE_CONF)
    shuffle_counts = []
    original_publish = steps.publish_sheet

    def count_and_publish(report_df, target):
        shuffle_counts.extend(count_shuffles_by_column(report_df, "booking_note"))
        return original_publish(report_df, target)

    monkeypatch.setattr(steps, "publish_sheet", count_and_publish)
    return shuffle_counts


def test_full_export_shuffles_bookings_once(spark, tmp_path, exported_shuffles):
    sheet_df = steps.headed_export(
        spark, make_linked_tables(spark, tmp_path, (1, 1, 3, 4, "a"))
    )
    assert collect_rows(sheet_df, "id", "customer_name", "pincode") == [
        ("1", "Ben Stone", "000004")
    ]
    assert exported_shuffles == [1]


def test_export_with_row_count_shuffles_bookings_once(
    spark, tmp_path, exported_shuffles
):
    tables = make_linked_tables(
        spark, tmp_path, (1, 1, 3, 4, "a"), (1, 1, 3, 4, "a"), (2, 9, 9, 9, "b")
    )
    assert collect_rows(steps.exported_row_count(spark, tables)) == [(3, 3)]
    assert exported_shuffles == [1]


# At two rows per task, more than four bookings need more than the two configured partitions.
SMALL_TASKS_CONF = {"spark.sql.shuffle.partitions": 2, TASK_ROWS_SETTING: 2}


def test_export_partition_count_scales_with_booking_count(spark, tmp_path, configure):
    configure({**SMALL_TASKS_CONF, TASK_ROWS_SETTING: 20})
    tables = make_linked_tables(
        spark, tmp_path, *[(booking_id, 1, 3, 4, "a") for booking_id in range(120)]
    )
    sheet_df = steps.headed_export(spark, tables)
    assert len(sheet_df.inputFiles()) == 6
    assert_same_rows(
        collect_rows(sheet_df, "id", "customer_name", "tests"),
        [
            (str(booking_id), "Ben Stone", "CBC" if booking_id == 1 else "")
            for booking_id in range(120)
        ],
    )


def test_repartitioned_joins_handle_duplicate_and_null_booking_ids(
    spark, tmp_path, configure
):
    configure({**LARGE_SCALE_CONF, **SMALL_TASKS_CONF})
    bookings = [(1, 1, 0, 4, "a"), (1, 2, 3, 5, "b"), (None, 2, 0, 4, "c")] * 8
    tables = make_linked_tables(spark, tmp_path, *bookings)
    report_df = build_report_rows(all_bookings(tables), tables, RUN_DATE)
    assert count_shuffles_by_column(
        report_df, "booking_note", "tests", "test_name"
    ) == [1, 0, 0]
    assert (
        len(
            re.findall(r"_salt#\w+, 3\), REPARTITION_BY_NUM", get_final_plan(report_df))
        )
        == 3
    )
    actual = [
        (r.source, r.id, r.customer_name, r.pincode, r.tests)
        for r in report_df.collect()
    ]
    expected = [
        ("live", 1, "Ada Stone", "000004", "CBC"),
        ("live", 1, "Ben Stone", "000005", "CBC"),
        ("live", None, "Di Marsh", "000004", None),
    ]
    assert_same_rows(actual, expected * 8)


def test_skewed_booking_tests_are_deduplicated_before_shuffle(
    spark, tmp_path, configure
):
    configure({**SMALL_TASKS_CONF, TASK_ROWS_SETTING: 50, GROUP_ROWS_SETTING: 50})
    source = write_tables(
        tmp_path,
        bookings=make_records("id", (1,), (2,)),
        booking_tests=make_records(
            "booking_id test_id", *[(1, 7), (1, 8)] * 400, (2, 8)
        ),
        lab_tests=make_records("id title", (7, "CBC"), (8, "TSH")),
    )
    report_df = steps.report_projection(spark, source).select("id", "tests")
    assert (
        max(
            row_count
            for columns, row_count in get_shuffle_stats(report_df)
            if "test_id" in columns
        )
        == 3
    )
    assert_same_rows(collect_rows(report_df), [(1, "CBC, TSH"), (2, "TSH")])
