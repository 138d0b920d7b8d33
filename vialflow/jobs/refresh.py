"""Publish the booking report as a sheet or workbook for the office, and as a sheet for each lab."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, posexplode, when

from vialflow.functions.clock import resolve_date
from vialflow.functions.numbers import MONEY_TOTAL, money_total
from vialflow.functions.rules import DEFAULT_BRAND
from vialflow.functions.text import non_empty
from vialflow.plans import links
from vialflow.plans.bookings import upcoming_bookings
from vialflow.plans.report import (
    REPORT_DURATIONS,
    REPORT_HEADERS,
    REPORT_ORDER,
    booking_report,
    open_report_tables,
    build_window_report_rows,
)
from vialflow.sinks.dataset import Dataset, Draft, Overtaken
from vialflow.sinks.sheet import format_cells, name_sheet, read_sheet, write_sheet
from vialflow.sinks.signposts import finds_compressed_sheets, put_up_signposts
from vialflow.sinks.workbook import (
    ROWS_PER_FILE,
    read_workbook,
    cast_to_cell_types,
    write_workbook,
)
from vialflow.sources.schemas import (
    MONEY_TYPE,
    IncompleteSourceError,
    SchemaMismatchError,
)
from vialflow.sources.tables import Source, open_tables
from vialflow.storage import transient_results

log = logging.getLogger(__name__)

SHEET = "sheet"
WORKBOOK = "workbook"
LAB_SHEETS = "labs"


class RefreshError(RuntimeError):
    """Raised when a refresh fails. Readers still see the last successfully published report.

    `missing` lists the tables and columns absent from the source, if that was the cause.
    `is_overtaken` is true if the cause was a concurrent refresh publishing first.
    """

    def __init__(self, run_date: date, cause: Exception):
        self.missing = cause.missing if isinstance(cause, IncompleteSourceError) else []
        self.is_overtaken = isinstance(cause, Overtaken)
        detail = (
            f": {cause}" if isinstance(cause, SchemaMismatchError | Overtaken) else ""
        )
        super().__init__(f"the report for {run_date} was not published{detail}")


@dataclass(frozen=True)
class WrittenSheet:
    """The path of a written sheet and its row count, excluding the header."""

    path: str
    rows: int


Audit = Callable[[WrittenSheet], None]


@contextmanager
def refreshing(target: Dataset, run_date: date) -> Iterator[Draft]:
    """Publish the block's output, or raise `RefreshError`. Read the source inside the block too."""
    try:
        with transient_results(target.spark), target.publish() as draft:
            yield draft
    except Exception as error:
        raise RefreshError(run_date, error) from error
    log.info("published the report for %s with %d rows", run_date, draft.facts["rows"])


def draft_sheet(
    draft: Draft, report: DataFrame, compressed: bool = False
) -> WrittenSheet:
    """Write `report` to the draft as the sheet to be published, preserving row order."""
    cells_df = format_cells(report, REPORT_DURATIONS)
    path = draft.add(SHEET, cells_df.schema)
    compressed = compressed and finds_compressed_sheets(draft.previous.root)
    draft.facts["rows"] = write_sheet(
        cells_df, path, REPORT_HEADERS, compressed=compressed
    )
    put_up_signposts(draft.previous.root, SHEET, list(REPORT_HEADERS.values()))
    return WrittenSheet(path, draft.facts["rows"])


def publish_sheet(
    report: DataFrame, target: str, compressed: bool = True
) -> WrittenSheet:
    """Replace the published sheet in `target` with `report`, preserving row order.

    Unlike the daily sheet, an export may cover all dates, so it is written as `.csv.gz`. Files are
    uncompressed if `compressed` is false or the target's SQL reader scripts would not find them.
    """
    with Dataset(report.sparkSession, target).publish() as draft:
        return draft_sheet(draft, report, compressed)


def show_in_catalog(target: Dataset, table: str) -> None:
    """Point a catalog table at the latest sheet, even if another refresh publishes concurrently."""
    registered_path = None
    while registered_path != (latest_path := target.current().path(SHEET)):
        name_sheet(target.spark, latest_path, REPORT_HEADERS, table)
        registered_path = latest_path


def refresh_report(
    spark: SparkSession,
    source: Source,
    target: str,
    run_date: date | None = None,
    brand: str = DEFAULT_BRAND,
    audit: Audit | None = None,
    table: str | None = None,
) -> WrittenSheet:
    """Build the report for today and tomorrow and publish it as the current sheet in `target`.

    Returns the sheet with its row count, or raises `RefreshError` and leaves `target` unchanged.
    The source is rejected before anything is written if a declared table is missing, or if any file
    to be read has a missing column or a type mismatch. Among concurrent refreshes, the first to
    finish publishes and the others fail. `audit` is called with the new sheet before it is visible
    to readers, and can block publication by raising.

    External programs can read the latest sheet by running `sheet.duckdb.sql` or `sheet.spark.sql`
    in `target`. If a metastore is available, `table` names a catalog table kept pointing at it.
    """
    dataset = Dataset(spark, target)
    run_date = resolve_date(spark, run_date)
    with refreshing(dataset, run_date) as draft:
        sheet = draft_sheet(draft, booking_report(spark, source, run_date, brand=brand))
        if audit:
            audit(sheet)
    if table:
        show_in_catalog(dataset, table)
    return sheet


def refresh_workbook(
    spark: SparkSession,
    source: Source,
    target: str,
    run_date: date | None = None,
    brand: str = DEFAULT_BRAND,
    rows_per_file: int = ROWS_PER_FILE,
) -> WrittenSheet:
    """Like `refresh_report`, but write `.xlsx` files with explicitly typed cells.

    Ids, ages and amounts are numeric. Everything else is text, so phone numbers keep their leading
    zeros and a note starting with `=` is never evaluated as a formula. Use a dedicated target.
    """
    run_date = resolve_date(spark, run_date)
    with refreshing(Dataset(spark, target), run_date) as draft:
        cells_df = cast_to_cell_types(
            booking_report(spark, source, run_date, brand=brand), REPORT_DURATIONS
        )
        path = draft.add(WORKBOOK, cells_df.schema)
        draft.facts["rows"] = write_workbook(
            cells_df, path, REPORT_HEADERS, rows_per_file
        )
    return WrittenSheet(path, draft.facts["rows"])


def workbook_path(spark: SparkSession, target: str) -> str:
    """Return the directory of `.xlsx` files currently published in `target`."""
    return Dataset(spark, target).current().path(WORKBOOK)


def read_workbook_cells(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per workbook data cell in `target`: its booking id, column, type and value."""
    workbook_df = read_workbook(spark, workbook_path(spark, target))
    booking_id = col("cells")[0]["value"].cast("bigint").alias("id")
    cell_type = col("cell.type")
    cell_value = col("cell.value")
    return workbook_df.select(
        booking_id, posexplode("cells").alias("place", "cell")
    ).select(
        "id",
        (col("place") + 1).alias("column_no"),
        "cell.header",
        cell_type.alias("cell_type"),
        when(cell_type == "number", cell_value).cast(MONEY_TOTAL).alias("number_value"),
        when(cell_type == "text", cell_value).alias("text_value"),
    )


def sheet_path(spark: SparkSession, target: str) -> str:
    """Return the directory of CSV files currently published in `target`."""
    return Dataset(spark, target).current().path(SHEET)


def read_report(spark: SparkSession, target: str) -> DataFrame:
    """Read a snapshot of the last published report in `target`, unaffected by later refreshes."""
    return read_sheet(spark, sheet_path(spark, target), REPORT_HEADERS)


def revenue_cell() -> Column:
    """Parse a sheet's Revenue cell as an amount, or null if the cell is empty."""
    return non_empty(col("total_paid_amount")).cast(MONEY_TYPE)


def publish_lab_reports(
    spark: SparkSession,
    source: Source,
    target: str,
    run_date: date | None = None,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """Publish the report partitioned by lab, so that no lab sees another's bookings.

    The partition key is `lab_id`, since lab names are not unique. Bookings without a lab get their
    own partition. Returns each partition's row count and revenue, read back from the output.
    """
    run_date = resolve_date(spark, run_date)
    leading_columns = ["lab_id", "source"]
    with transient_results(spark), Dataset(spark, target).publish() as draft:
        tables = open_report_tables(open_tables(spark, source), run_date)
        bookings_df = upcoming_bookings(tables, run_date)
        report_df = build_window_report_rows(
            bookings_df, tables, run_date, leading=leading_columns, brand=brand
        )
        # Range partitioning splits a large lab across files; grouping would send it to one task.
        sorted_df = report_df.orderBy("lab_id", *REPORT_ORDER).drop("source")
        cells_df = format_cells(sorted_df, REPORT_DURATIONS, unchanged=["lab_id"])
        path = draft.add(LAB_SHEETS, cells_df.schema)
        draft.facts["rows"] = write_sheet(
            cells_df, path, REPORT_HEADERS, folder_per="lab_id"
        )

    lab_summary_df = (
        read_lab_reports(spark, target)
        .groupBy("lab_id")
        .agg(
            count("*").alias("rows_written"),
            count_if(col("tests") == "").alias("rows_without_tests"),
            money_total(revenue_cell()).alias("revenue"),
        )
    )
    return links.with_lab(lab_summary_df, tables).select(
        "lab_id", "lab_name", "rows_written", "rows_without_tests", "revenue"
    )


def read_lab_reports(spark: SparkSession, target: str) -> DataFrame:
    """Read all lab reports in `target`, including the `lab_id` partition column."""
    path = Dataset(spark, target).current().path(LAB_SHEETS)
    cells_df = read_sheet(spark, path, REPORT_HEADERS, folder_per="lab_id")
    return cells_df.withColumn("lab_id", col("lab_id").cast("bigint"))
