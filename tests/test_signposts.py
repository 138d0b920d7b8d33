"""Tests for publishing the latest sheet under a stable name for readers without this package."""

import json
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest
from tests.landing import StreamHarness, make_live_report_job
from tests.support import make_change_record, make_records, collect_rows
from vialflow.jobs.refresh import draft_sheet, read_report, refresh_report
from vialflow.presets import RUN_DATE
from vialflow.sinks.dataset import Dataset

EXTERNAL_READER_SCRIPT = """
import json, pathlib, sys
sys.path.append(sys.argv[2])
import duckdb
sys.modules["vialflow"] = None
duckdb.execute(pathlib.Path(sys.argv[1]).read_text())
print(json.dumps([duckdb.table("sheet").columns, *duckdb.table("sheet").fetchall()]))
"""


@pytest.fixture
def landing(spark, tmp_path, configure):
    """A booking today and one tomorrow, of a customer who is made up for the test."""
    configure({"spark.sql.shuffle.partitions": 2})
    harness = StreamHarness(spark, tmp_path)
    dates = [RUN_DATE, RUN_DATE + timedelta(days=1)]
    harness.deliver(
        bookings=make_records(
            "id booking_date customer_id", (1, dates[0], 7), (2, dates[1], 7)
        ),
        customers=make_records("id mobile_number", (7, "0000000001")),
    )
    return harness


def test_batch_without_report_changes_leaves_no_new_sheet_version(
    spark, tmp_path, landing
):
    sheet_path = f"{tmp_path}/sheet"
    changed_at = "2025-02-28 16:00"
    out_of_window_insert = make_change_record(
        1, 3, "insert", changed_at, booking_date=RUN_DATE + timedelta(days=9)
    )
    noop_update = make_change_record(
        2, 1, "update", changed_at, booking_date=RUN_DATE, customer_id=7
    )
    landing.run(
        make_live_report_job(RUN_DATE, sheet=sheet_path),
        booking_changes=[out_of_window_insert, noop_update],
    )
    assert Dataset(spark, f"{landing.target}/report").current().number == 2
    assert len(list(Path(sheet_path, "data").iterdir())) == 1
    assert sorted(collect_rows(read_report(spark, sheet_path), "id")) == [
        ("1",),
        ("2",),
    ]


def test_live_sheet_recovers_after_interruption_and_concurrent_refresh(
    spark, tmp_path, landing, monkeypatch
):
    sheet_path = f"{tmp_path}/sheet"
    job = make_live_report_job(RUN_DATE, sheet=sheet_path)

    def run_with_draft_fn(draft_fn, **new_records):
        monkeypatch.setattr("vialflow.streaming.report.draft_sheet", draft_fn)
        landing.run(job, **new_records)
        return sorted(
            booking_id
            for (booking_id,) in collect_rows(read_report(spark, sheet_path), "id")
        )

    def raise_interrupted(*_):
        raise InterruptedError

    def draft_with_concurrent_refresh(*args):
        draft_sheet(*args)
        refresh_report(spark, landing.source, sheet_path, date(2030, 1, 1))

    with pytest.raises(InterruptedError):
        run_with_draft_fn(raise_interrupted)
    assert run_with_draft_fn(draft_sheet) == ["1", "2"]
    deletes = [make_change_record(1, 1, "delete", "2025-02-28 16:00")]
    assert (
        run_with_draft_fn(draft_with_concurrent_refresh, booking_changes=deletes) == []
    )
    assert run_with_draft_fn(draft_sheet) == ["2"]
