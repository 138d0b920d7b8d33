import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.landing import StreamHarness, make_live_report_job
from tests.result_types import RESULT_TYPES
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_same_rows,
    make_change_record,
    make_records,
    collect_rows,
    get_scan_metrics,
    format_column_types,
    write_table,
)
from vialflow.presets import COPIED_AT, RUN_DATE, streams
from vialflow.sinks.dataset import Dataset
from vialflow.sources.schemas import BOOKING_CHANGE_SCHEMA
from vialflow.statements import load_statement
from vialflow.storage import Folder
from vialflow.streaming import dispatch, ingest, intake, report, sessions
from vialflow.streaming.feeds import Feeds

CHANGES = ["booking_changes"]
NEXT_DAY = RUN_DATE + timedelta(days=1)


def live_half(feeds, target):
    job = make_live_report_job(RUN_DATE, with_archive=False)(feeds, target)
    return replace(job, read=lambda: job.read().drop("source"))


# Maps each SQL statement name to its streaming job factory and the tables that the job streams.
JOBS = {
    "stream_live_report": (live_half, CHANGES),
    "stream_report_rollover": (make_live_report_job(NEXT_DAY), CHANGES),
    "stream_booking_enrichment": (report.booking_enrichment, CHANGES),
    "stream_test_lists": (report.booked_test_lists, ["bookings", "booking_tests"]),
    "stream_hourly_intake": (intake.hourly_intake, CHANGES),
    "stream_promocode_bursts": (intake.promocode_bursts, CHANGES),
    "stream_slot_load": (dispatch.slot_load, CHANGES),
    "stream_assignment_alerts": (dispatch.assignment_alerts, CHANGES),
    "stream_booking_sessions": (sessions.booking_sessions, ["bookings"]),
}


@pytest.fixture
def landing(spark, tmp_path, configure):
    configure({**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": 2})
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("name", [*JOBS, "stream_change_ingest"])
def test_sample_replay_matches_sql(spark, sample, name):
    result_df = getattr(streams, name)(spark, sample)
    assert format_column_types(result_df) == RESULT_TYPES[name]
    assert_matches_sql(result_df, sample, load_statement(name))


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_out_of_order_data_and_mid_batch_crash(
    landing, monkeypatch, name
):
    (job, streamed_tables), tables = JOBS[name], generate_edge_case_tables(seed=2)
    original_commit = Folder.create_text

    def commit_and_crash(*args):
        original_commit(*args)
        raise InterruptedError("crash")

    landing.run(
        job, **tables | {table: tables[table][::2] for table in streamed_tables}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(Folder, "create_text", commit_and_crash)
        landing.run(job, **{table: tables[table][1::4] for table in streamed_tables})
    result_df = landing.run(
        job, **{table: tables[table][3::4] for table in streamed_tables}
    )
    assert_matches_sql(result_df, landing.source, load_statement(name))


def test_ingest_deduplicates_changes_and_quarantines_unknown_ops(spark, landing):
    valid_change = make_change_record(
        1, 7, "insert", "2025-01-01 10:00", booking_note="kept whole"
    )
    invalid_change = make_change_record(2, 7, "INSERT", "2025-01-01 10:00")
    late_change = make_change_record(
        3, 7, "update", "2026-01-01 10:00", published_at="2026-01-01 11:00:01"
    )
    landing.run(
        ingest.change_ingest,
        booking_changes=[valid_change, valid_change, invalid_change],
    )
    landing.run(ingest.change_ingest, booking_changes=[late_change])
    log_df = landing.run(
        ingest.change_ingest, booking_changes=[valid_change, invalid_change]
    )
    assert set(BOOKING_CHANGE_SCHEMA) <= set(log_df.columns)
    assert sorted(collect_rows(log_df, "change_id", "booking_note", "is_late")) == [
        (1, "kept whole", False),
        (3, None, True),
    ]
    assert Path(landing.target, "log", "changed_on=2026-01-01").is_dir()
    assert collect_rows(spark.read.parquet(f"{landing.target}/quarantine"), "op") == [
        ("INSERT",)
    ]


def test_live_report_updates_after_each_batch(landing):
    def run_batch(*changes):
        job = JOBS["stream_live_report"][0]
        return [
            booking_id
            for (booking_id,) in collect_rows(
                landing.run(job, booking_changes=changes), "id"
            )
        ]

    def make_reschedule(change_id, booking_id, new_date):
        return make_change_record(
            change_id, booking_id, "update", "2025-02-28 16:00", booking_date=new_date
        )

    landing.deliver(
        bookings=make_records("id booking_date", (1, "2025-02-28"), (2, "2025-03-05"))
    )
    assert run_batch() == [1]
    assert run_batch(
        make_reschedule(10, 1, "2025-03-02"), make_reschedule(11, 2, "2025-03-01")
    ) == [2]
    assert (
        run_batch(
            make_reschedule(9, 1, "2025-02-28"),
            make_change_record(12, 2, "delete", "2025-02-28 17:00"),
        )
        == []
    )
    with pytest.raises(ValueError, match="another copy"):
        report.live_report(landing.feeds, landing.target, COPIED_AT + timedelta(days=1))


def test_window_and_ages_roll_over_at_midnight_without_new_data(spark, landing):
    booking_dates = [
        (1, "2025-02-28"),
        (2, "2025-03-01"),
        (3, "2025-03-02"),
        (4, "2025-03-09"),
    ]
    patient_keys = {"customer_id": 1, "family_member_id": 0}
    landing.deliver(
        bookings=[
            row | patient_keys
            for row in make_records("id booking_date", *booking_dates)
        ],
        history_bookings=make_records("id booking_date", (5, "2025-03-02")),
        customers=make_records("id dob", (1, "2000-03-01")),
        booking_changes=[
            make_change_record(
                1, 4, "update", "2025-02-28 16:00", booking_date="2025-03-02"
            )
        ],
    )
    clock_dates = [RUN_DATE]
    job = report.live_report(
        landing.feeds, landing.target, COPIED_AT, clock=lambda: clock_dates[-1]
    )
    assert collect_rows(job.catch_up(), "id", "customer_age") == [(1, 24), (2, 24)]

    report_dataset = Dataset(spark, f"{landing.target}/report")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(job.follow, "1 second")
        clock_dates.append(NEXT_DAY)
        try:
            while report_dataset.current().facts["run_date"] != NEXT_DAY.isoformat():
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(job.read(), "id", "customer_age") == [
        (2, 25),
        (3, 25),
        (4, None),
        (5, None),
    ]
    assert collect_rows(landing.run(make_live_report_job(date(2025, 3, 9)))) == []


def test_slot_load_removes_empty_slots(landing):
    def apply_update(change_id, booking_time, **overrides):
        fields = {
            "booking_date": "2025-03-01",
            "booking_time": booking_time,
            **overrides,
        }
        changes = [make_change_record(change_id, 1, "update", "2025-02-01", **fields)]
        return collect_rows(
            landing.run(dispatch.slot_load, booking_changes=changes),
            "slot",
            "unassigned",
        )

    assert apply_update(1, 0) == [("00:00 - 00:30", 1)]
    assert apply_update(2, 1800, phlebo_id=4) == [("00:30 - 01:00", 0)]
    assert apply_update(4, 1800, booking_status="Cancelled") == []
    assert apply_update(3, 3600) == []


def test_alert_fires_on_event_time_timeout_and_is_retracted_by_late_change(landing):
    def run_batch(*changes):
        alerts_df = landing.run(dispatch.assignment_alerts, booking_changes=changes)
        return collect_rows(alerts_df, "id", "is_open")

    insert_change = make_change_record(1, 1, "insert", "2025-02-01 10:00")
    assert (
        run_batch(insert_change, make_change_record(2, 2, "update", "2025-02-01 11:00"))
        == []
    )
    assert run_batch(make_change_record(3, 2, "update", "2025-02-01 11:00:01")) == [
        (1, True)
    ]
    assert run_batch(
        make_change_record(5, 1, "update", "2025-02-01 12:00", phlebo_id=9)
    ) == [(1, False)]
    assert (
        run_batch(make_change_record(4, 1, "update", "2025-02-01 11:00", phlebo_id=8))
        == []
    )


def test_late_booking_merges_two_sessions(landing):
    def run_batch(*rows):
        bookings = make_records("id customer_id family_member_id created_at", *rows)
        sessions_df = landing.run(sessions.booking_sessions, bookings=bookings)
        return collect_rows(sessions_df, "session_start", "bookings", "patients")

    start, midpoint, end = (
        datetime(2025, 2, 1, *time_parts) for time_parts in [(10,), (10, 30), (11,)]
    )
    assert_same_rows(
        run_batch((1, 1, 0, start), (2, 1, 5, end)), [(start, 1, 1), (end, 1, 1)]
    )
    assert run_batch((3, 1, 5, midpoint)) == [(start, 3, 2)]


def test_batch_merges_and_writes_only_adjacent_sessions(spark, landing, monkeypatch):
    def make_bookings(customer_id, minutes):
        timestamps = [
            datetime(2025, 1, 1) + timedelta(minutes=minute) for minute in minutes
        ]
        rows = [
            (customer_id, minute, created_at)
            for minute, created_at in zip(minutes, timestamps)
        ]
        return make_records("customer_id family_member_id created_at", *rows)

    continuous_bookings = make_bookings(1, range(0, 10_000, 20))
    daily_bookings = make_bookings(2, range(0, 144_000, 1440))
    landing.run(
        sessions.booking_sessions, bookings=continuous_bookings + daily_bookings
    )
    span_counts = []
    original_merge = sessions._chained

    def count_and_merge(spans_df, session_gap):
        span_counts.append(spans_df.count())
        return original_merge(spans_df, session_gap)

    monkeypatch.setattr(sessions, "_chained", count_and_merge)
    late_bookings = make_bookings(1, [-20, 0, 10_000]) + make_bookings(2, [10, 144_000])
    result_df = landing.run(sessions.booking_sessions, bookings=late_bookings)
    assert collect_rows(
        result_df.filter("customer_id = 1"), "bookings", "patients"
    ) == [(503, 502)]
    assert span_counts == [5 + 2]
    for table, expected_count in [("sessions", 3), ("patients", 4)]:
        snapshot = Dataset(spark, f"{landing.target}/{table}").current()
        assert snapshot.read(list(snapshot.parts)[-1]).count() == expected_count


def test_sessions_scanned_per_batch_do_not_grow_with_history(landing, monkeypatch):
    def make_bookings(day, customer_ids):
        return make_records(
            "customer_id created_at",
            *[(n, f"2025-01-0{day} 10:00") for n in customer_ids],
        )

    for day in (1, 2, 3):
        landing.run(
            sessions.booking_sessions,
            bookings=make_bookings(day, range(200 if day < 3 else 5)),
        )
    scanned_counts = []
    original_filter = sessions._within_pause

    def count_and_filter(stored_sessions, periods, session_gap):
        scanned_counts.extend(
            get_scan_metrics(
                original_filter(stored_sessions, periods, session_gap), "numOutputRows"
            )
        )
        return original_filter(stored_sessions, periods, session_gap)

    monkeypatch.setattr(sessions, "_within_pause", count_and_filter)
    result_df = landing.run(sessions.booking_sessions, bookings=make_bookings(3, [1]))
    assert scanned_counts == [5] and result_df.filter("bookings = 2").count() == 1


def test_old_files_are_read_unless_max_file_age_is_set(spark, landing):
    def count_intake_rows(**feed_options):
        feeds = Feeds(spark, str(landing.source), **feed_options)
        return (
            intake.hourly_intake(feeds, f"{landing.target}/{len(feed_options)}")
            .catch_up()
            .count()
        )

    landing.deliver(
        booking_changes=[make_change_record(1, 1, "insert", "2025-02-01 10:00")]
    )
    assert count_intake_rows() == count_intake_rows(file_age_days=90) == 1
    restored_file = landing.source / "booking_changes.parquet" / "restored.parquet"
    write_table(
        restored_file,
        "booking_changes",
        [make_change_record(2, 2, "insert", "2025-02-01 11:00")],
    )
    os.utime(restored_file, (1, 1))
    assert (count_intake_rows(), count_intake_rows(file_age_days=90)) == (2, 1)


def test_follow_keeps_running_until_query_is_stopped(spark, landing):
    job = intake.hourly_intake(landing.feeds, landing.target)
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(job.follow, "100 milliseconds")
        while not spark.streams.active:
            assert not future.done()
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            landing.deliver(
                booking_changes=[make_change_record(1, 1, "insert", "2025-02-01 10:15")]
            )
            query.processAllAvailable()
            assert collect_rows(job.read(), "hour_start", "bookings") == [
                (datetime(2025, 2, 1, 10), 1)
            ]
        finally:
            query.stop()
    future.result()
