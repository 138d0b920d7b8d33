"""A report on date-partitioned tables reads only the partitions in its date window."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.landing import make_live_report_job
from tests.support import (
    assert_same_rows,
    make_change_record,
    get_final_plan,
    make_records,
    collect_rows,
    get_scan_metrics,
    write_table,
    write_tables,
)
from vialflow.filesystems import to_portable_location
from vialflow.jobs.backfill import rebuild_month
from vialflow.jobs.layout import partition_by_date
from vialflow.plans.report import booked_test_lines, booking_report
from vialflow.presets import RUN_DATE
from vialflow.sinks.dataset import Dataset, list_superseded_folders
from vialflow.sinks.date_folders import (
    NULL_DATE_PARTITION,
    read_date_partitions,
    write_date_partitions,
)
from vialflow.sources import tables
from vialflow.sources.schemas import REPORT_TABLES, IncompleteSourceError
from vialflow.streaming.feeds import Feeds


def write_daily_source(folder: Path, archived_days: int, title: str = "CBC") -> str:
    """Write one single-test booking per day, from `archived_days` ago to two days ahead."""

    def make_bookings(offsets):
        return make_records(
            "id booking_date",
            *[(offset, RUN_DATE + timedelta(offset)) for offset in offsets],
        )

    def make_booking_tests(booking_ids):
        return make_records(
            "booking_id test_id", *[(booking_id, 1) for booking_id in booking_ids]
        )

    history_offsets = range(-archived_days, 1)
    live_offsets = range(3)
    return write_tables(
        folder,
        history_bookings=make_bookings(history_offsets),
        history_booking_tests=make_booking_tests(history_offsets),
        bookings=[*make_bookings(live_offsets), {"id": 50}],
        booking_tests=make_booking_tests([*live_offsets, 50, 99, None]),
        lab_tests=make_records("id title", (1, title)),
    )


def test_opened_file_count_is_independent_of_archive_size(spark, tmp_path, monkeypatch):
    validate_files = tables.require_sound_files
    file_counts = {}

    def count_and_validate(spark, name, files):
        file_counts[days] += len(files)
        validate_files(spark, name, files)

    for days in (2, 60):
        partitioned_path = partition_by_date(
            spark, write_daily_source(tmp_path, days), f"{tmp_path}/dated-{days}"
        )
        with monkeypatch.context() as patch:
            patch.setattr(tables, "require_sound_files", count_and_validate)
            file_counts[days] = 0
            report_df = booking_report(spark, partitioned_path, RUN_DATE)
        file_counts[days] += sum(get_scan_metrics(report_df, "numFiles"))
        assert collect_rows(report_df, "id", "tests") == [
            (0, "CBC"),
            (0, "CBC"),
            (1, "CBC"),
        ]
    assert (
        file_counts[2] == file_counts[60]
        and len(list(Path(partitioned_path).rglob("*.parquet"))) > 120
    )


def test_other_jobs_read_all_rows_and_date_filters_prune_partitions(
    spark, tmp_path, target
):
    source = write_daily_source(tmp_path, 40)
    unpartitioned = tables.open_tables(spark, source)
    partitioned = tables.open_tables(spark, partition_by_date(spark, source, target))
    for name in REPORT_TABLES:
        assert partitioned[name].dtypes == unpartitioned[name].dtypes
        assert partitioned[name].exceptAll(unpartitioned[name]).isEmpty()
        assert partitioned[name].count() == unpartitioned[name].count()
    assert booked_test_lines(spark, target).count() == 45

    today_df = partitioned["history_bookings"].filter(f"booking_date = '{RUN_DATE}'")
    assert get_scan_metrics(today_df, "numFiles") == [1]
    assert re.search(
        r"PartitionFilters: \[[^\]]*booking_date", get_final_plan(today_df)
    )
    assert rebuild_month(spark, target, f"{tmp_path}/months", RUN_DATE) == 28 + 1
    assert booking_report(spark, target, RUN_DATE + timedelta(30)).isEmpty()


def test_partial_refresh_leaves_archive_unchanged(spark, tmp_path, target):
    partition_by_date(spark, write_daily_source(tmp_path, 5), target)
    parts_before = Dataset(spark, target).current().parts
    updated_source = write_daily_source(tmp_path, 5, "TSH")
    partition_by_date(spark, updated_source, target, only=["bookings", "lab_tests"])
    parts_after = Dataset(spark, target).current().parts
    changed_tables = {
        name for name in parts_before if parts_before[name] != parts_after[name]
    }
    assert changed_tables == {"bookings", "booking_tests", "lab_tests"}
    assert (
        collect_rows(booking_report(spark, target, RUN_DATE), "tests") == [("TSH",)] * 3
    )


def get_written_dates(target: str, version: int, table: str) -> set[str]:
    folders = Path(target).glob(f"data/{version:012d}-*/{table}/*=*")
    return {folder.name.partition("=")[2] for folder in folders}


def test_refresh_rewrites_only_partitions_affected_by_rescheduled_booking(
    spark, tmp_path, target
):
    partition_by_date(spark, write_daily_source(tmp_path, 20), target)
    source = write_daily_source(tmp_path / "later", 20)
    offset_by_id = {i: i for i in range(-20, 1)}
    offset_by_id[-19] = 1
    updated_rows = make_records(
        "id booking_date",
        *[(i, RUN_DATE + timedelta(offset)) for i, offset in offset_by_id.items()],
    )
    write_table(
        Path(source, "history_bookings.parquet"), "history_bookings", updated_rows
    )
    partition_by_date(spark, source, target)

    old_date, new_date = (str(RUN_DATE + timedelta(offset)) for offset in (-19, 1))
    assert get_written_dates(target, 2, "history_bookings") == {new_date}
    assert get_written_dates(target, 2, "history_booking_tests") == {new_date}
    assert not get_written_dates(target, 2, "booking*")
    assert (-19, "CBC") in collect_rows(
        booking_report(spark, target, RUN_DATE), "id", "tests"
    )

    target_tables = tables.open_tables(spark, target)
    active_files = {
        to_portable_location(file)
        for name in REPORT_TABLES
        for file in target_tables[name].inputFiles()
    }
    superseded_folders = list_superseded_folders(spark, target)
    superseded_files = {
        str(file)
        for folder in superseded_folders
        for file in Path(folder).rglob("*.parquet")
    }
    assert (
        superseded_files
        == set(map(str, Path(target).rglob("*.parquet"))) - active_files
    )
    assert sum(folder.endswith(old_date) for folder in superseded_folders) == 2


def test_detects_partition_changes_and_ignores_row_order(spark, target):
    schema = "a int, b int, day date"
    dataset = Dataset(spark, target)

    def write_and_verify(rows):
        df = spark.createDataFrame(rows, "a int, b int, day string")
        with dataset.publish() as draft:
            write_date_partitions(
                draft, "t", df.selectExpr("a", "b", "date(day) AS day"), "day", []
            )
        stored_df = read_date_partitions(
            spark.read.schema(schema), dataset.current(), "t"
        )
        assert_same_rows(
            collect_rows(stored_df.selectExpr("a", "b", "string(day)")), rows
        )
        return get_written_dates(target, draft.number, "t")

    unchanged_day, null_shift_day, replaced_day, deleted_day = (
        f"2025-01-0{day}" for day in range(1, 5)
    )
    unchanged_rows = [(1, 2, unchanged_day), (3, 4, unchanged_day)]
    write_and_verify(
        [
            *unchanged_rows,
            (1, None, null_shift_day),
            *[(1, 1, replaced_day)] * 2,
            (1, 1, deleted_day),
            (1, 1, None),
        ]
    )
    updated_rows = [
        *unchanged_rows[::-1],
        (None, 1, null_shift_day),
        *[(2, 2, replaced_day)] * 2,
        (1, 1, "+10000-01-01"),
    ]
    assert write_and_verify([*updated_rows, (1, 1, None)]) == {
        null_shift_day,
        replaced_day,
        "+10000-01-01",
    }
    assert write_and_verify([*updated_rows, *[(1, 1, None)] * 2]) == {
        NULL_DATE_PARTITION
    }
    assert not write_and_verify(unchanged_rows) and not write_and_verify([])


def test_refreshed_copy_matches_source(spark, tmp_path, awkward, target):
    partition_by_date(spark, awkward, target)
    trimmed_tables = {
        name: rows[2:] for name, rows in generate_edge_case_tables(seed=0).items()
    }
    source_tables = tables.open_tables(spark, write_tables(tmp_path, **trimmed_tables))
    target_tables = tables.open_tables(
        spark, partition_by_date(spark, source_tables, target)
    )
    for name in REPORT_TABLES:
        assert_same_rows(
            collect_rows(target_tables[name]), collect_rows(source_tables[name])
        )


def test_booking_rescheduled_into_live_report_includes_its_tests(
    spark, tmp_path, target
):
    partition_by_date(spark, write_daily_source(tmp_path, 3), target)
    reschedule = make_change_record(
        1, 2, "update", "2025-02-28 16:00", booking_date=RUN_DATE
    )
    write_table(
        Path(target, "booking_changes.parquet", "a.parquet"),
        "booking_changes",
        [reschedule],
    )
    report_df = make_live_report_job(RUN_DATE)(
        Feeds(spark, target), f"{tmp_path}/live"
    ).catch_up()
    assert collect_rows(report_df, "id", "tests") == [
        (0, "CBC"),
        (0, "CBC"),
        (2, "CBC"),
        (1, "CBC"),
    ]


def test_externally_written_partitions_are_pruned_and_validated(spark, tmp_path):
    for name in set(REPORT_TABLES) - {"bookings"}:
        write_table(tmp_path / f"{name}.parquet", name, [])
    bookings_df = tables.open_tables(spark, write_daily_source(tmp_path / "plain", 0))[
        "bookings"
    ]
    table_path = f"{tmp_path}/bookings.parquet"
    bookings_df.filter("id <> 2").write.partitionBy("booking_date").parquet(table_path)
    schema_drift_df = bookings_df.filter("id = 2").drop("status")
    schema_drift_df.write.partitionBy("booking_date").parquet(table_path, mode="append")
    assert collect_rows(booking_report(spark, tmp_path, RUN_DATE), "id") == [(0,), (1,)]
    with pytest.raises(IncompleteSourceError, match="bookings.status"):
        booking_report(spark, tmp_path, RUN_DATE + timedelta(1))


def write_source_with_renamed_partition(
    spark, folder: Path, partition_name: str
) -> Path:
    """Write date-partitioned live bookings, using `partition_name` for tomorrow's partition."""
    for table in set(REPORT_TABLES) - {"bookings"}:
        write_table(folder / f"{table}.parquet", table, [])
    bookings_df = tables.open_tables(spark, write_daily_source(folder / "plain", 0))[
        "bookings"
    ]
    table_path = folder / "bookings.parquet"
    bookings_df.filter("id <> 1").write.partitionBy("booking_date").parquet(
        str(table_path)
    )
    bookings_df.filter("id = 1").drop("booking_date").write.parquet(
        f"{table_path}/{partition_name}"
    )
    return folder


@pytest.mark.parametrize("day", ["2025-3-1", "2025-03-01 00%3A00%3A00"])
def test_reads_partition_with_noncanonical_date_format(spark, tmp_path, day):
    source = write_source_with_renamed_partition(spark, tmp_path, f"booking_date={day}")
    assert collect_rows(booking_report(spark, source, RUN_DATE), "id") == [(0,), (1,)]


def test_rejects_renamed_partition_column(spark, tmp_path):
    source = write_source_with_renamed_partition(
        spark, tmp_path, "visit_date=2025-03-01"
    )
    with pytest.raises(
        IncompleteSourceError, match="bookings.booking_date in .*visit_date=2025-03-01"
    ):
        booking_report(spark, source, RUN_DATE)
