"""Streaming jobs that incrementally maintain the report and parts of it."""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, xxhash64

from vialflow.functions import rules
from vialflow.functions.checksums import rows_checksum
from vialflow.functions.clock import in_date_window, resolve_date, slot_label
from vialflow.jobs.refresh import draft_sheet
from vialflow.operators.bloom import build_bloom_filter
from vialflow.operators.joins import bloom_semi_join, union_all, filter_by_key_range
from vialflow.plans import links
from vialflow.plans.bookings import BOOKING_KEY, LIVE, all_test_rows
from vialflow.plans.changes import changed_after, is_insert
from vialflow.plans.report import REPORT_HEADERS, REPORT_ORDER, build_report_rows
from vialflow.plans.window import StoredWindow, store_window
from vialflow.sinks.batch_tables import AppendTable, UpsertTable
from vialflow.sinks.dataset import Dataset, Overtaken
from vialflow.sources.corrections import ChangeLog, CorrectedTables, to_change_records
from vialflow.sources.schemas import BOOKING_TABLES, CORRECTION_FEEDS
from vialflow.storage import materialize, transient_results
from vialflow.streaming import reverse_index
from vialflow.streaming.feeds import Feeds
from vialflow.streaming.job import StreamJob, cached, foreach_batch_writer

log = logging.getLogger(__name__)

_REPORT_COLUMNS = ["source", *REPORT_HEADERS]


def live_report(
    feeds: Feeds,
    target: str,
    copied_at: datetime,
    brand: str = rules.DEFAULT_BRAND,
    clock: Callable[[], date] | None = None,
    with_archive: bool = True,
    sheet: str | None = None,
) -> StreamJob:
    """Maintain the current date's report from the snapshot at `copied_at` and subsequent changes.

    The job consumes `booking_changes` and each `<table>_corrections.parquet` present in the source
    when it first starts: inserts, updates and deletes of test rows, people, addresses, the
    catalogue, promo codes, lookups and the archive. Each micro-batch recomputes only the affected
    report rows, using a reverse index to map changed rows to the bookings that depend on them.

    When `clock` (today's date by default) advances, the whole window is rebuilt, even if no changes
    arrive. The latest change to each row is retained for this rebuild, and so that older changes
    arriving out of order are ignored. If `with_archive` is false, only live bookings are included.

    `sheet` is an output location like that of `refresh_report`, with the same stable names for
    readers. The full report is published there from the stored rows whenever a micro-batch or date
    rollover changes any cell.
    """
    clock = clock or partial(resolve_date, feeds.spark, None)
    corrected = feeds.corrected_tables()
    report = _LiveReport(
        feeds, target, copied_at, brand, clock, with_archive, corrected, sheet
    )
    report.follow_the_date()
    report.show_sheet()
    booking_changes = feeds.stream("booking_changes").filter(changed_after(copied_at))
    change_streams = [
        to_change_records(feeds.stream(CORRECTION_FEEDS[name]), name)
        for name in corrected
    ]
    change_streams.append(
        to_change_records(booking_changes, "bookings", version="change_id")
    )
    writer = foreach_batch_writer(union_all(change_streams), target, report.apply)
    return StreamJob(feeds, [writer], report.read, report.follow_the_date)


class _LiveReport:
    """Manage a live report's change log, reverse index and report rows, committed in that order.

    The change log is the source of truth. The index always covers the report rows, and both can be
    rebuilt from the log at any time, so a batch interrupted between commits is safe to retry. The
    optional sheet is published last and records a checksum of its rows.
    """

    def __init__(
        self,
        feeds: Feeds,
        target: str,
        copied_at: datetime,
        brand: str,
        clock: Callable[[], date],
        with_archive: bool,
        corrected: list[str],
        sheet: str | None,
    ):
        self._feeds = feeds
        self._brand = brand
        self._clock = clock
        self._sources = (
            reverse_index.BOOKING_SOURCES if with_archive else {"bookings": LIVE}
        )
        self._log = ChangeLog(feeds.spark, f"{target}/changed")
        self._index = AppendTable(
            feeds.spark, f"{target}/index", reverse_index.INDEX_ENTRY_KEY
        )
        self._rows = UpsertTable(feeds.spark, f"{target}/report", BOOKING_KEY)
        self._sheet = Dataset(feeds.spark, sheet) if sheet else None
        self._is_indexed = bool(corrected)
        self._settings = {
            "copied_at": copied_at.isoformat(),
            "with_archive": with_archive,
            "corrected": corrected,
        }
        # Micro-batches and tick callbacks run on different threads.
        self._writing = RLock()
        report_meta, index_meta = (
            table.dataset.current().facts for table in (self._rows, self._index)
        )
        if report_meta.get("settings", self._settings) != self._settings:
            raise ValueError(
                f"{target} holds the report of another copy or other tables"
            )
        is_consistent = (
            report_meta
            and report_meta["run_date"] == (index_meta or report_meta)["run_date"]
        )
        self._shown = (
            date.fromisoformat(report_meta["run_date"]) if is_consistent else None
        )

    def read(self) -> DataFrame:
        return self._rows.read().select(_REPORT_COLUMNS).orderBy(REPORT_ORDER)

    def follow_the_date(self) -> None:
        with self._writing:
            today = self._clock()
            if today == self._shown:
                return
            with transient_results(self._feeds.spark):
                window = self._window(today)
                metadata = self._facts(today)
                tests = self._test_rows(window)
                if self._is_indexed:
                    entries = reverse_index.build_index_entries(window, tests)
                    self._index.replace(entries, self._index.next_batch(), **metadata)
                report_rows = self._listed(window, tests, today)
                self._rows.replace(report_rows, self._rows.next_batch(), **metadata)
            self._shown = today
            self.show_sheet()

    def show_sheet(self) -> None:
        """Publish the report rows to the sheet, unless their checksum is unchanged."""
        if not self._sheet:
            return
        [checksum] = self._rows.read().agg(rows_checksum(_REPORT_COLUMNS)).first()
        if self._sheet.current().facts.get("shows") == checksum:
            return
        try:
            with self._sheet.publish() as draft:
                draft_sheet(draft, self.read().drop("source"))
                draft.facts["shows"] = checksum
        except Overtaken as exc:
            log.warning("the sheet waits for the next batch: %s", exc)

    def apply(self, changes: DataFrame, batch: int) -> None:
        with self._writing:
            self.follow_the_date()
            batch_changes, changed_tables = self._log.record(changes, batch)
            if not changed_tables:
                return
            affected_keys = self._affected(batch_changes, changed_tables)
            window = self._window(self._shown, affected_keys)
            metadata = self._facts(self._shown)
            tests = self._test_rows(window)
            if self._is_indexed:
                entries = reverse_index.build_index_entries(window, tests)
                self._index.append(entries, self._index.next_batch(), **metadata)

            # Affected bookings missing from the window were deleted or moved to a date outside it.
            tombstones = affected_keys.join(window.bookings, BOOKING_KEY, "left_anti")
            updates = union_all([self._listed(window, tests, self._shown), tombstones])
            self._rows.upsert(
                updates, self._rows.next_batch(), isnull("booking_date"), **metadata
            )
            self.show_sheet()

    def _affected(self, changes: DataFrame, tables: list[str]) -> DataFrame:
        """Return the keys of bookings whose report rows these changes may insert, update or delete.

        Most changes concern other dates. A booking can only enter the report through a change to
        its own row dated within the window, so other changes to bookings outside the report are
        filtered out without a shuffle.
        """
        is_in_window = in_date_window(col("booking_date"), self._shown)
        changed_keys = reverse_index.get_changed_booking_keys(changes)
        report_rows = self._rows.stored()
        key_dfs = [
            reverse_index.get_changed_booking_keys(
                changes.filter(is_in_window), self._sources
            ),
            bloom_semi_join(changed_keys, BOOKING_KEY, report_rows),
        ]
        if self._is_indexed:
            key_dfs.append(
                reverse_index.find_dependent_booking_keys(
                    changes, tables, self._index.read()
                )
            )
        return materialize(union_all(key_dfs).distinct(), "affected")

    def _window(
        self, run_date: date, affected_keys: DataFrame | None = None
    ) -> StoredWindow:
        """Materialize the bookings in the report window, optionally filtered by `affected_keys`."""
        snapshot = self._feeds.tables()
        # A booking rescheduled into the window is read from the change log, but its test rows are
        # still stored under its old date.
        date_pruned = CorrectedTables(
            snapshot.between(run_date, run_date + timedelta(days=1)), self._log
        )
        tables = CorrectedTables(snapshot, self._log, stored=True)
        if affected_keys is not None:
            bloom_filter = build_bloom_filter(
                affected_keys, xxhash64(*BOOKING_KEY), affected_keys.count()
            )

        def read_bookings(name: str, source: str) -> DataFrame:
            def filter_affected(df: DataFrame) -> DataFrame:
                in_range = filter_by_key_range(
                    df, "id", affected_keys.filter(col("source") == source)
                )
                return bloom_filter.passed(in_range, xxhash64(lit(source), "id"))

            df = (
                date_pruned[name]
                if affected_keys is None
                else date_pruned.narrowed(name, filter_affected)
            )
            return df.select(lit(source).alias("source"), "*")

        bookings = union_all(
            read_bookings(name, source) for name, source in self._sources.items()
        )
        window = store_window(
            bookings.filter(in_date_window(col("booking_date"), run_date)), tables
        )
        window.tables.require(set(self._log.tables()) - set(BOOKING_TABLES), at_once=2)
        return window

    def _test_rows(self, window: StoredWindow) -> DataFrame:
        """Return the window's test rows, materialized if both the index and the report use them."""
        tests = all_test_rows(window.tables, self._sources.values())
        return materialize(tests, "test-rows") if self._is_indexed else tests

    def _listed(
        self, window: StoredWindow, tests: DataFrame, run_date: date
    ) -> DataFrame:
        options = {"test_rows": tests, "hot": window.hot, "brand": self._brand}
        return build_report_rows(window.bookings, window.tables, run_date, **options)

    def _facts(self, run_date: date) -> dict[str, object]:
        return {"run_date": run_date.isoformat(), "settings": self._settings}


def booking_enrichment(
    feeds: Feeds, target: str, brand: str = rules.DEFAULT_BRAND
) -> StreamJob:
    """Enrich each new booking with dispatch details and append it exactly once.

    Rows are deduplicated against the target table, so the stream is stateless and its joins can be
    planned using the actual size of each micro-batch.
    """
    table = AppendTable(feeds.spark, f"{target}/bookings")
    base_columns = [
        "change_id",
        "id",
        "booking_date",
        "booking_time",
        "booking_admin_type",
    ]
    join_keys = ["customer_id", "family_member_id", "address_id", "city_id", "lab_id"]

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df.distinct()) as bookings:
            new_bookings = table.unseen(bookings, "change_id").withColumn(
                "source", lit(LIVE)
            )
            table.append(
                _enrich_for_dispatch(store_window(new_bookings, feeds.tables()), brand),
                batch,
            )

    inserts = feeds.stream("booking_changes").filter(is_insert())
    inserts = inserts.select(*base_columns, *join_keys, *rules.CHANNEL_COLUMNS)
    return StreamJob(
        feeds, [foreach_batch_writer(inserts, target, process_batch)], table.read
    )


def _enrich_for_dispatch(window: StoredWindow, brand: str) -> DataFrame:
    tables, hot_keys = window.tables, window.hot
    return (
        links.with_patient(window.bookings, tables, hot_keys)
        .transform(links.with_address, tables, hot_keys)
        .transform(links.with_city, tables)
        .transform(links.with_lab, tables)
        .transform(links.with_channel, tables)
        .select(
            "change_id",
            "id",
            "booking_date",
            slot_label(col("booking_time")).alias("slot"),
            col("patient_name").alias("customer_name"),
            "mobile_number",
            "pincode",
            "city_name",
            "lab_name",
            rules.customer_type(brand).alias("customer_type"),
            "channel",
        )
    )


def booked_test_lists(feeds: Feeds, target: str) -> StreamJob:
    """Maintain each live booking's test lists. Bookings and test rows may arrive in either order.

    The two streams are unioned and aggregated by ID, and a result is emitted once its booking has
    arrived. This avoids a stream-stream join, which would have to keep every row in state.
    """
    tests = links.with_test_details(feeds.stream("booking_tests"), feeds.tables())
    streams = [
        feeds.stream("bookings").select("id", lit(True).alias("is_booking")),
        tests.withColumnRenamed("booking_id", "id").withColumn(
            "is_booking", lit(False)
        ),
    ]
    test_lists = (
        union_all(streams)
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max("is_booking").alias("has_booking"),
            count_if(~col("is_booking")).alias("test_rows"),
            *links.listed_tests(),
        )
        .filter("has_booking")
        .drop("has_booking")
    )
    table = UpsertTable(feeds.spark, f"{target}/lists", ["id"])
    return StreamJob(
        feeds, [foreach_batch_writer(test_lists, target, table.upsert)], table.read
    )
