"""Tests for workbook output, verified with an XLSX parser independent of the library's reader."""

import json
import posixpath
import re
import zipfile
from datetime import date
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.awkward import EDGE_CASE_STRINGS
from tests.support import make_records, collect_rows, write_tables
from vialflow.filesystems import UnsupportedFilesystemError
from vialflow.jobs.refresh import RefreshError, read_workbook_cells, refresh_workbook
from vialflow.plans.report import REPORT_HEADERS
from vialflow.presets import RUN_DATE
from vialflow.sinks.workbook import MANIFEST, read_workbook, write_workbook

# Synthetic strings that an importer would coerce to another type, and XML escaping edge cases.
AMBIGUOUS_STRINGS = [
    "0012",
    "+91 98",
    "=1+1",
    "-5",
    "1e3",
    "2025-02-28",
    "TRUE",
    "@x",
    "<a>&amp;]]>",
]
ESCAPING_EDGE_CASES = [
    "_x000D_",
    "_x005F_x0041_",
    "_x0041\r",
    "\x01\x1f\uffff",
    "x" * 40_000,
]


def read_xlsx_sheets(directory) -> list[list[list]]:
    """Read each file's rows via its package relationships: text as `str`, numbers as `Decimal`."""

    def load_related_part(package, source, rel_type):
        rels_path = posixpath.join(
            posixpath.dirname(source), "_rels", f"{Path(source).name}.rels"
        )
        rels = minidom.parse(package.open(rels_path)).getElementsByTagName(
            "Relationship"
        )
        [rel] = [
            rel for rel in rels if rel.getAttribute("Type").endswith(f"/{rel_type}")
        ]
        part = posixpath.join(posixpath.dirname(source), rel.getAttribute("Target"))
        assert f'PartName="/{part}"' in package.read("[Content_Types].xml").decode()
        return part, minidom.parse(package.open(part))

    def parse_cell(cell, formats):
        assert not cell.getElementsByTagName("f")
        if not cell.firstChild:
            return None
        if cell.getAttribute("t") != "inlineStr":
            return Decimal(cell.firstChild.firstChild.data)
        [text] = cell.getElementsByTagName("t")
        assert formats[int(cell.getAttribute("s"))].getAttribute("numFmtId") == "49"
        assert text.getAttribute("xml:space") == "preserve"
        return re.sub(
            "_x([0-9A-F]{4})_",
            lambda match: chr(int(match[1], 16)),
            text.firstChild.data,
        )

    def read_rows(file):
        with zipfile.ZipFile(file) as package:
            workbook, _ = load_related_part(package, "", "officeDocument")
            styles, sheet = (
                load_related_part(package, workbook, rel_type)[1]
                for rel_type in ("styles", "worksheet")
            )
        formats = styles.getElementsByTagName("cellXfs")[0].getElementsByTagName("xf")
        for row_number, row in enumerate(sheet.getElementsByTagName("row"), start=1):
            assert row.firstChild.getAttribute("r") == f"A{row_number}"
            yield [parse_cell(cell, formats) for cell in row.childNodes]

    return [list(read_rows(file)) for file in sorted(Path(directory).glob("*.xlsx"))]


def test_preserves_strings_and_numeric_precision(spark, target, caplog):
    texts = [*EDGE_CASE_STRINGS, *AMBIGUOUS_STRINGS, *ESCAPING_EDGE_CASES, None]
    rows = [
        (2**62 + n, Decimal("-9999999999.99") + n, text) for n, text in enumerate(texts)
    ]
    rows.append((None, None, "only text"))
    df = spark.createDataFrame(
        rows, "id bigint, amount decimal(12,2), note string"
    ).coalesce(1)
    assert write_workbook(df, target, {"note": "Note & more"}) == len(rows)
    expected = [[row_id, amount, text or None] for row_id, amount, text in rows]
    assert read_xlsx_sheets(target) == [[["id", "amount", "Note & more"], *expected]]
    read_back = collect_rows(
        read_workbook(spark, target).orderBy("row_no"), "cells.value"
    )
    assert [values[2] for (values,) in read_back] == [row[2] for row in expected]
    assert f"{len(texts) + 1} cells" in caplog.text


def test_splits_files_at_row_limit_and_preserves_order(
    spark, sample, target, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    result = refresh_workbook(spark, sample, target, RUN_DATE, rows_per_file=40)
    sheets = read_xlsx_sheets(result.path)
    assert all(sheet[0] == list(REPORT_HEADERS.values()) for sheet in sheets)
    assert max(map(len, sheets)) == 41 and len(sheets) > 12
    sort_keys = [(row[1], row[0]) for sheet in sheets for row in sheet[1:]]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == result.rows


def test_refresh_replaces_workbook_only_on_success(spark, tmp_path, target):
    source = write_tables(
        tmp_path, bookings=make_records("id booking_date", (1, RUN_DATE))
    )
    refresh_workbook(spark, source, target, RUN_DATE)
    with pytest.raises(RefreshError):
        refresh_workbook(spark, source, target, RUN_DATE, rows_per_file=2**20)
    assert read_workbook_cells(spark, target).count() == 31
    empty_result = refresh_workbook(spark, source, target, date(2030, 1, 1))
    assert empty_result.rows == 0 and read_xlsx_sheets(empty_result.path) == [
        [list(REPORT_HEADERS.values())]
    ]
    assert read_workbook_cells(spark, target).isEmpty()


def make_flaky_df(spark, num_failures: int):
    """Return a range whose second partition fails `num_failures` times after emitting most rows."""

    def emit_then_fail(batches):
        yield from batches
        if (
            TaskContext.get().partitionId()
            and TaskContext.get().attemptNumber() < num_failures
        ):
            raise ConnectionError("a loss that is made up for the test")

    return spark.range(60_000, numPartitions=2).mapInArrow(emit_then_fail, "id bigint")


def test_discards_output_of_failed_task_attempts(spark, target):
    assert (
        write_workbook(make_flaky_df(spark, 1), target, {}, rows_per_file=7000)
        == 60_000
    )
    manifest_files = json.loads(Path(target, MANIFEST).read_text())["files"]
    assert sorted(file.name for file in Path(target).iterdir()) == [
        MANIFEST,
        *manifest_files,
    ]
    actual_df = read_workbook(spark, target).orderBy("file", "row_no")
    assert collect_rows(actual_df, col("cells.value")[0]) == [
        (str(number),) for number in range(60_000)
    ]


def test_failed_job_leaves_no_files(spark, target):
    with pytest.raises(Exception, match="made up for the test"):
        write_workbook(make_flaky_df(spark, 9), target, {}, rows_per_file=7000)
    assert not [path for path in Path(target).rglob("*") if path.is_file()]


def test_rejects_inexact_types_unsupported_filesystems_and_overwrites(
    spark, target, mounted
):
    with pytest.raises(Exception, match="neither text nor an exact number"):
        write_workbook(spark.sql("SELECT 0.1d AS share"), target, {})
    with pytest.raises(UnsupportedFilesystemError):
        write_workbook(spark.range(1), mounted, {})
    write_workbook(spark.range(1), target, {})
    with pytest.raises(Exception, match="holds a workbook already"):
        write_workbook(spark.range(2), target, {})
