import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, make_records, collect_rows, write_tables
from vialflow.jobs.refresh import (
    LAB_SHEETS,
    RefreshError,
    publish_lab_reports,
    read_lab_reports,
    read_report,
    refresh_report,
)
from vialflow.plans.report import REPORT_HEADERS
from vialflow.presets import RUN_DATE
from vialflow.sinks.dataset import Dataset, NotPublishedError

HEADER = list(REPORT_HEADERS.values())


def read_csv_rows(directory) -> list[list[str]]:
    """Read a report's data rows without Spark, as an external consumer would."""
    files = sorted(Path(directory).glob("*.csv"))
    rows = []
    assert files
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == HEADER
        rows += data_rows
    return rows


@pytest.fixture(scope="module")
def three_days(tmp_path_factory):
    rows = [(1, "2025-01-01", 1), (2, "2025-01-02", 2), (3, "2025-01-03", None)]
    bookings = make_records("id booking_date lab_id", *rows)
    return write_tables(tmp_path_factory.mktemp("days"), bookings=bookings)


def test_csv_files_have_header_and_rows_sorted_by_date(
    spark, sample, target, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    report = refresh_report(spark, sample, target, RUN_DATE)
    dates = [row[HEADER.index("Booking Date")] for row in read_csv_rows(report.path)]
    assert len(list(Path(report.path).glob("*.csv"))) > 1
    assert len(dates) == report.rows
    assert dates == sorted(dates) and set(dates) == {"2025-02-28", "2025-03-01"}


def test_free_text_round_trips_through_spark_and_external_readers(
    spark, tmp_path, target
):
    rows = [
        (booking_id, RUN_DATE, note)
        for booking_id, note in enumerate(EDGE_CASE_STRINGS)
    ]
    source = write_tables(
        tmp_path, bookings=make_records("id booking_date booking_note", *rows)
    )
    report = refresh_report(spark, source, target, RUN_DATE)
    assert [
        row[HEADER.index("Booking Note")] for row in read_csv_rows(report.path)
    ] == EDGE_CASE_STRINGS
    assert_same_rows(
        collect_rows(read_report(spark, target)), map(tuple, read_csv_rows(report.path))
    )


def test_empty_date_window_writes_header_only(spark, three_days, target):
    refresh_report(spark, three_days, target, date(2025, 1, 1))
    report = refresh_report(spark, three_days, target, date(2030, 1, 1))
    assert report.rows == 0 and read_csv_rows(report.path) == []
    assert read_report(spark, target).isEmpty()


def test_failed_refresh_raises_and_publishes_nothing(spark, tmp_path, target):
    with pytest.raises(RefreshError, match="2025-02-28"):
        refresh_report(spark, tmp_path / "no such source", target, RUN_DATE)
    with pytest.raises(NotPublishedError):
        read_report(spark, target)


def test_missing_source_column_raises_and_preserves_published_report(
    spark, tmp_path, target
):
    source = write_tables(
        tmp_path, bookings=make_records("id booking_date", (1, RUN_DATE))
    )
    bookings_path = Path(source, "bookings.parquet")
    table = pq.read_table(bookings_path)
    pq.write_table(
        table.select(table.column_names[::-1]).append_column("extra", [[1]]),
        bookings_path,
    )
    report = refresh_report(spark, source, target, RUN_DATE)
    published_paths = set(Path(target).rglob("*"))

    pq.write_table(table.rename_columns({"booking_date": "visit_date"}), bookings_path)
    with pytest.raises(RefreshError, match="lacks bookings.booking_date") as exc_info:
        refresh_report(spark, source, target, RUN_DATE)
    assert exc_info.value.missing == ["bookings.booking_date"]
    assert (
        set(Path(target).rglob("*")) == published_paths
        and len(read_csv_rows(report.path)) == 1
    )


def test_refresh_leaves_no_intermediate_data_in_shared_storage(
    spark, three_days, target, shared
):
    paths_before = set(shared.glob("vialflow/*"))
    refresh_report(spark, three_days, target, date(2025, 1, 1))
    assert set(shared.glob("vialflow/*")) == paths_before


def test_catalog_table_points_to_latest_report(spark, three_days, tmp_path):
    def refresh_and_query(run_date):
        refresh_report(
            spark, three_days, f"{tmp_path}/the lab's", run_date, table="newest_sheet"
        )
        return sorted(collect_rows(spark.sql("SELECT `Booking Id` FROM newest_sheet")))

    assert refresh_and_query(date(2025, 1, 1)) == [("1",), ("2",)]
    assert refresh_and_query(date(2025, 1, 3)) == [("3",)]
    assert refresh_and_query(date(2030, 1, 1)) == []
    assert spark.table("newest_sheet").columns == HEADER


def test_uncommitted_files_from_killed_refresh_are_never_read(
    spark, three_days, target
):
    uncommitted_paths = []

    def simulate_crash(report):
        uncommitted_paths.append(report.path)
        raise SystemExit

    refresh_report(spark, three_days, target, date(2025, 1, 1))
    with pytest.raises(SystemExit):
        refresh_report(
            spark, three_days, target, date(2025, 1, 2), audit=simulate_crash
        )
    assert len(read_csv_rows(uncommitted_paths[0])) == 2
    assert sorted(collect_rows(read_report(spark, target), "id")) == [("1",), ("2",)]
    refresh_report(spark, three_days, target, date(2025, 1, 2))
    assert sorted(collect_rows(read_report(spark, target), "id")) == [("2",), ("3",)]


def test_lab_partitions_are_sorted_and_cover_full_report(
    spark, awkward, tmp_path, target
):
    full_report = refresh_report(spark, awkward, str(tmp_path / "whole"), RUN_DATE)
    publish_lab_reports(spark, awkward, target, RUN_DATE)
    partition_dirs = Path(Dataset(spark, target).current().path(LAB_SHEETS)).glob(
        "lab_id=*"
    )
    lab_reports = [read_csv_rows(directory) for directory in partition_dirs]
    assert len(lab_reports) == 6
    assert all(
        report == sorted(report, key=lambda row: row[1]) for report in lab_reports
    )
    assert sorted(row for report in lab_reports for row in report) == sorted(
        read_csv_rows(full_report.path)
    )


def test_drops_partition_for_lab_without_bookings(spark, three_days, target):
    publish_lab_reports(spark, three_days, target, date(2025, 1, 1))
    publish_lab_reports(spark, three_days, target, date(2025, 1, 2))
    actual = collect_rows(read_lab_reports(spark, target), "lab_id", "id")
    assert_same_rows(actual, [(2, "2"), (None, "3")])
    assert not Path(
        Dataset(spark, target).current().path(LAB_SHEETS), "lab_id=1"
    ).exists()


def test_lab_reports_include_brand_in_customer_type(spark, tmp_path, target):
    bookings = make_records("id booking_date booking_admin_type", (1, RUN_DATE, 2))
    publish_lab_reports(
        spark, write_tables(tmp_path, bookings=bookings), target, RUN_DATE, "Acme"
    )
    assert collect_rows(read_lab_reports(spark, target), "customer_type") == [
        ("P2 - Acme Repeat",)
    ]
