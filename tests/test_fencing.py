"""Test that exactly one of several concurrent writers commits."""

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Barrier

import pytest

import vialflow
from tests.support import make_records, collect_rows, write_tables
from vialflow.jobs import refresh
from vialflow.jobs.refresh import RefreshError, read_report, refresh_report
from vialflow.sinks.dataset import Dataset, Overtaken, publish_table
from vialflow.storage import Folder, _put_if_absent

# Loops on stdin: one line opens a draft and prints "held", and the next triggers the commit.
CONCURRENT_WRITER_SCRIPT = """
import sys
from vialflow.session import build_session
from vialflow.sinks.dataset import Dataset, Overtaken

dataset = Dataset(build_session("local[1]"), sys.argv[1])
while sys.stdin.readline():
    try:
        with dataset.publish() as draft:
            draft.facts["writer"] = int(sys.argv[2])
            print("held", flush=True)
            sys.stdin.readline()
        print("published", flush=True)
    except Overtaken:
        print("overtaken", flush=True)
"""


@pytest.fixture
def source(tmp_path):
    rows = [(day, date(2025, 1, day)) for day in (1, 11, 21)]
    return write_tables(tmp_path, bookings=make_records("id booking_date", *rows))


@pytest.mark.parametrize("through_a_mount_table", [False, True])
def test_exactly_one_concurrent_thread_commits(
    spark, tmp_path, mounted, monkeypatch, through_a_mount_table
):
    dataset = Dataset(spark, mounted if through_a_mount_table else str(tmp_path))
    barrier = Barrier(6, timeout=60)
    original_link = os.link

    def synchronized_link(*paths):
        barrier.wait()
        original_link(*paths)

    def publish(num_rows):
        with dataset.publish() as draft:
            draft.write("table", spark.range(num_rows, numPartitions=1))

    monkeypatch.setattr(os, "link", synchronized_link)
    with ThreadPoolExecutor(6) as pool:
        errors = [
            future.exception() for future in [pool.submit(publish, n) for n in range(6)]
        ]
    assert sum(isinstance(error, Overtaken) for error in errors) == 5
    assert dataset.current().read("table").count() == errors.index(None)
    assert [
        len(list((tmp_path / name).iterdir())) for name in ("_commits", "data")
    ] == [1, 1]


def test_exactly_one_concurrent_process_commits(spark, target):
    def start_writer(writer_id):
        options = {
            "stdin": subprocess.PIPE,
            "stdout": subprocess.PIPE,
            "text": True,
            "bufsize": 1,
        }
        command = [
            sys.executable,
            "-c",
            CONCURRENT_WRITER_SCRIPT,
            target,
            str(writer_id),
        ]
        return subprocess.Popen(
            command, cwd=Path(vialflow.__file__).parents[1], **options
        )

    def signal_writers():
        for writer in writers:
            writer.stdin.write("\n")
        return [writer.stdout.readline().strip() for writer in writers]

    with start_writer(0) as first, start_writer(1) as second:
        writers = [first, second]
        for expected_version in range(1, 41):
            assert signal_writers() == ["held", "held"]
            outcomes, version = signal_writers(), Dataset(spark, target).current()
            assert sorted(outcomes) == ["overtaken", "published"]
            assert version.number == expected_version
            assert outcomes[version.facts["writer"]] == "published"


def test_stale_refresh_cannot_overwrite_newer_report(
    spark, source, target, monkeypatch
):
    original_booking_report = refresh.booking_report

    def build_with_concurrent_refresh(*args, **kwargs):
        stale_report = original_booking_report(*args, **kwargs)
        monkeypatch.undo()
        refresh_report(spark, source, target, date(2025, 1, 11))
        return stale_report

    monkeypatch.setattr(refresh, "booking_report", build_with_concurrent_refresh)
    with pytest.raises(RefreshError, match="another run has published") as exc_info:
        refresh_report(spark, source, target, date(2025, 1, 1))
    assert exc_info.value.is_overtaken and collect_rows(
        read_report(spark, target), "id"
    ) == [("11",)]
    assert len(list(Path(target, "data").iterdir())) == 1
    refresh_report(spark, source, target, date(2025, 1, 21))
    assert collect_rows(read_report(spark, target), "id") == [("21",)]


def test_retried_commit_is_idempotent(spark, target, monkeypatch):
    create_text = Folder.create_text
    monkeypatch.setattr(
        Folder, "create_text", lambda *args: [create_text(*args), create_text(*args)]
    )
    assert publish_table(spark.range(3), target).count() == 3


def test_put_if_absent_distinguishes_conflict_from_unsupported_write(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    _put_if_absent(folder._files, folder._path("name"), b"first", is_explicit=False)
    with pytest.raises(FileExistsError):
        _put_if_absent(
            folder._files, folder._path("name"), b"second", is_explicit=False
        )
    with pytest.raises(Exception, match="conditional.overwrite"):
        _put_if_absent(
            folder._files, folder._path("other"), b"unfenced", is_explicit=True
        )
    assert folder.names("*") == ["name"] and folder.read_text("name") == "first"


def test_create_text_without_hard_links_rejects_overwrite_and_warns(
    spark, target, monkeypatch, caplog
):
    def failing_link(*_paths):
        raise PermissionError(1, "made up for the test")

    monkeypatch.setattr(os, "link", failing_link)
    folder = Folder(spark, target)
    folder.create_text("name", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("name", "second")
    assert folder.read_text("name") == "first" and "not safe" in caplog.text
