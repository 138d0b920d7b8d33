"""The live report reflects changes to all of its source tables. All personal data is synthetic."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.landing import StreamHarness, make_live_report_job
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_change_record,
    make_records,
    collect_rows,
    get_scan_metrics,
    write_tables,
)
from vialflow.presets import RUN_DATE
from vialflow.sinks.dataset import Dataset
from vialflow.sources.corrections import (
    ChangeLog,
    CorrectedTables,
    to_change_records,
    get_key_columns,
)
from vialflow.sources.schemas import CORRECTION_FEEDS
from vialflow.storage import Folder

TODAY_REPORT_JOB = make_live_report_job(RUN_DATE)


@pytest.fixture
def landing(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    harness = StreamHarness(spark, tmp_path)
    harness.deliver(**dict.fromkeys(CORRECTION_FEEDS.values(), ()))
    return harness


def make_correction_feeds(op="update", version=1, **tables):
    cdc_fields = {"op": op, "version": version}
    return {
        CORRECTION_FEEDS[name]: [row | cdc_fields for row in rows]
        for name, rows in tables.items()
    }


def get_last_written_ids(spark, harness):
    snapshot = Dataset(spark, f"{harness.target}/report").current()
    return sorted(
        booking_id
        for (booking_id,) in collect_rows(snapshot.read(list(snapshot.parts)[-1]), "id")
    )


def test_customer_and_test_corrections_apply_without_booking_change(spark, landing):
    live_bookings = [(i, RUN_DATE, i) for i in range(1, 60)]
    landing.run(
        TODAY_REPORT_JOB,
        bookings=make_records("id booking_date customer_id", *live_bookings),
        history_bookings=make_records("id booking_date customer_id", (2, RUN_DATE, 99)),
        customers=make_records(
            "id mobile_number", (1, "0000000001"), (2, "0000000002")
        ),
        lab_tests=make_records("id title", (7, "CBC")),
    )
    corrections = make_correction_feeds(
        customers=make_records("id mobile_number", (1, "0000000009")),
        booking_tests=make_records("booking_id test_id", (2, 7)),
    )
    report_df = landing.run(TODAY_REPORT_JOB, **corrections).filter("id <= 2")
    assert collect_rows(report_df, "source", "mobile_number", "tests") == [
        ("live", "0000000009", None),
        ("history", None, None),
        ("live", "0000000002", "CBC"),
    ]
    assert get_last_written_ids(spark, landing) == [1, 2]


def test_changes_outside_date_window_write_no_report_rows(spark, landing):
    other_day = RUN_DATE + timedelta(days=9)
    changed_at = "2025-02-28 16:00"
    bookings = [(i, RUN_DATE if i <= 2 else other_day) for i in range(1, 60)]
    landing.deliver(bookings=make_records("id booking_date", *bookings))
    # Booking 2 leaves the date window and booking 3 enters it; higher IDs stay outside.
    changes = [
        make_change_record(i, i, "update", changed_at, booking_date=other_day)
        for i in range(2, 60)
    ]
    changes.append(
        make_change_record(99, 3, "update", changed_at, booking_date=RUN_DATE)
    )
    assert collect_rows(
        landing.run(TODAY_REPORT_JOB, booking_changes=changes), "id"
    ) == [(1,), (3,)]
    assert get_last_written_ids(spark, landing) == [2, 3]


def test_late_arriving_dimension_rows_resolve_along_join_chain(landing):
    def run_batch(**tables):
        return collect_rows(landing.run(TODAY_REPORT_JOB, **tables), "tests", "channel")

    booking = make_change_record(
        1, 1, "insert", "2025-02-28 16:00", booking_date=RUN_DATE, promocode="Save"
    )
    test_row = make_records("booking_id test_id", (1, 7))
    assert run_batch(
        booking_changes=[booking], **make_correction_feeds(booking_tests=test_row)
    ) == [(None, None)]
    lab_tests = make_records("id test_and_package_id", (7, 3))
    promocodes = make_records("promocode promocode_category", ("SAVE", 4))
    assert run_batch(
        **make_correction_feeds("insert", lab_tests=lab_tests, promocodes=promocodes)
    ) == [(None, None)]
    masters = make_records("id name", (3, "Lipid Panel"))
    lookups = make_records(
        "kind id name", ("promocode_categories", 4, "Print"), ("labs", 4, "Other")
    )
    final_inserts = make_correction_feeds(
        "insert", tests_and_packages_masters=masters, lookups=lookups
    )
    assert run_batch(**final_inserts) == [("Lipid Panel", "Print")]


def test_stale_changes_do_not_overwrite_or_restore_rows(landing):
    def apply_changes(*changes):
        feed = make_records("id version op pincode", *changes)
        return collect_rows(
            landing.run(TODAY_REPORT_JOB, customer_addresses_corrections=feed),
            "pincode",
        )

    bookings = [(i, RUN_DATE, i) for i in (1, 2, 3)]
    landing.deliver(bookings=make_records("id booking_date address_id", *bookings))
    latest_changes = [
        (1, 5, "update", "new"),
        (2, 5, "delete", "gone"),
        (3, 5, "update", "tied"),
    ]
    assert apply_changes(*latest_changes, (1, 4, "update", "older")) == [
        ("new",),
        (None,),
        ("tied",),
    ]
    late_arrivals = [
        (1, 3, "delete", None),
        (2, 4, "insert", "older"),
        (3, 5, "delete", None),
    ]
    assert apply_changes(*late_arrivals, *latest_changes) == [
        ("new",),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("crash_after", ["changed", "index"])
def test_corrections_to_all_tables_survive_crash_and_date_rollover(
    landing, tmp_path, monkeypatch, crash_after
):
    old, new = generate_edge_case_tables(seed=3), generate_edge_case_tables(seed=4)
    new |= {name: new[name][1:] for name in CORRECTION_FEEDS} | {
        "bookings": old["bookings"]
    }
    commit = Folder.create_text

    def get_deleted_rows(name):
        new_keys = {tuple(map(row.get, get_key_columns(name))) for row in new[name]}
        return [
            row
            for row in old[name]
            if tuple(map(row.get, get_key_columns(name))) not in new_keys
        ]

    def commit_and_crash(folder, *args):
        commit(folder, *args)
        if folder.uri.endswith(crash_after):
            raise InterruptedError("crash")

    deletes = make_correction_feeds(
        "delete", **{name: get_deleted_rows(name) for name in CORRECTION_FEEDS}
    )
    landing.run(
        TODAY_REPORT_JOB, **old | {"booking_changes": new["booking_changes"]}, **deletes
    )
    next_day_job = make_live_report_job(RUN_DATE + timedelta(days=1))
    landing.run(next_day_job)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(Folder, "create_text", commit_and_crash)
        landing.run(
            next_day_job,
            **make_correction_feeds(**{name: new[name] for name in CORRECTION_FEEDS}),
        )
    expected_source = write_tables(tmp_path / "expected", **new)
    assert_matches_sql(
        landing.run(next_day_job), expected_source, "${stream_report_rollover}"
    )


def test_highest_version_wins_before_and_after_log_compaction(spark, target):
    log = ChangeLog(spark, target)
    table = "customer_addresses"
    columns = [
        "1L AS id",
        "'update' AS op",
        "string(version) AS pincode",
        "'' AS complete_address",
    ]
    for batch_id in [*range(8), 7, 8]:
        feed_df = spark.range(1, 3, 1, 1).selectExpr(
            f"id * {batch_id % 5 + 1} AS version"
        )
        _, tables = log.record(
            to_change_records(feed_df.selectExpr("version", *columns), table), batch_id
        )
        assert tables == log.tables() == [table]
        max_version = str(2 * min(batch_id + 1, 5))
        assert collect_rows(log.read(table, lambda df: df), "pincode") == [
            (max_version,)
        ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_corrected_table_scans_log_once_and_preserves_nulls_and_duplicates(
    spark, landing, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    snapshot_rows = [
        (1, 7),
        (1, 7),
        (2, 7),
        (2, 7),
        (3, None),
        (None, 7),
        (None, None),
        (5, 7),
        (5, 7),
    ]
    changes = [(2, 7, 1, "delete"), (None, 7, 1, "delete"), (5, 7, 1, "update")]
    changes += [(4, None, 1, "delete"), (4, None, 2, "insert")]
    landing.deliver(
        booking_tests=make_records("booking_id test_id", *snapshot_rows),
        booking_tests_corrections=make_records(
            "booking_id test_id version op", *changes
        ),
    )
    log = ChangeLog(spark, landing.target)
    tables = landing.feeds.tables()
    log.record(
        to_change_records(tables["booking_tests_corrections"], "booking_tests"), 0
    )
    corrected_df = CorrectedTables(tables, log)["booking_tests"]
    assert sorted(get_scan_metrics(corrected_df, "numOutputRows")) == [
        len(changes),
        len(snapshot_rows),
    ]
    expected = [(1, 7), (1, 7), (3, None), (None, None), (5, 7), (4, None)]
    assert_same_rows(collect_rows(corrected_df), expected)


def test_batch_without_new_changes_writes_no_report_rows(spark, landing):
    landing.deliver(bookings=make_records("id booking_date", (1, RUN_DATE)))
    pre_snapshot_change = make_change_record(1, 1, "delete", "2020-01-01 00:00")
    assert collect_rows(
        landing.run(TODAY_REPORT_JOB, booking_changes=[pre_snapshot_change]), "id"
    ) == [(1,)]
    assert Dataset(spark, f"{landing.target}/report").current().number == 1


def test_rejects_new_feed_for_existing_target(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    TODAY_REPORT_JOB(harness.feeds, harness.target)
    harness.deliver(customers_corrections=[])
    with pytest.raises(ValueError, match="other tables"):
        TODAY_REPORT_JOB(harness.feeds, harness.target)
