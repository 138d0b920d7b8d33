"""Partition tables by date for pruning, or bucket them to avoid shuffling large tables in joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from vialflow.concurrency import run_concurrently
from vialflow.operators.skew import salted_lookup_join
from vialflow.sinks.dataset import Dataset
from vialflow.sinks.date_folders import write_date_partitions
from vialflow.sources.schemas import (
    BOOKING_TABLES,
    LARGE_DIMENSIONS,
    REPORT_TABLES,
    TEST_ROW_PARENT_TABLES,
)
from vialflow.sources.tables import Source, Tables, open_tables
from vialflow.storage import transient_results

# Test rows whose booking ids differ only in this many low-order bits are co-located.
_ID_BUCKET_BITS = 20


def partition_by_date(
    spark: SparkSession,
    source: Source,
    target: str,
    only: Sequence[str] = REPORT_TABLES,
) -> str:
    """Publish the report tables to `target`, partitioned by booking date, and return `target`.

    Test rows are partitioned by their booking's date. A report on this source lists and reads only
    the partitions for its own dates, regardless of archive size. Rows are sorted by booking within
    each partition, and large partitions are written by several tasks. No catalog is required.

    Rerun to update `target` incrementally: only partitions whose rows have changed are rewritten,
    however old they are. `only` limits the tables read and leaves the rest unchanged, e.g. to skip
    the archive on a day when nothing was archived. Bookings and their test rows are always updated
    together.
    """
    tables = open_tables(spark, source)
    selected_tables = set(only)
    if unknown_tables := selected_tables - set(REPORT_TABLES):
        raise ValueError(f"the report has no table {', '.join(sorted(unknown_tables))}")
    for table_pair in TEST_ROW_PARENT_TABLES.items():
        selected_tables.update(
            table_pair if selected_tables.intersection(table_pair) else ()
        )

    def write_table(name: str) -> None:
        if name in BOOKING_TABLES:
            write_date_partitions(draft, name, tables[name], "booking_date", ["id"])
        elif name in TEST_ROW_PARENT_TABLES:
            write_date_partitions(
                draft, name, dated_tests[name], "booking_date", ["booking_id"]
            )
        else:
            draft.write(name, tables[name])

    with transient_results(spark), Dataset(spark, target).publish() as draft:
        draft.keep(name for name in draft.previous.parts if name not in selected_tables)
        pending_tables = [name for name in REPORT_TABLES if name not in draft.parts]
        tables.require(pending_tables)
        dated_tests = {
            name: _with_booking_date(tables, name)
            for name in TEST_ROW_PARENT_TABLES.keys() & pending_tables
        }
        run_concurrently(spark, pending_tables, write_table)
    return target


def lay_out_tables(
    spark: SparkSession,
    source: Source,
    database: str,
    location: str,
    buckets: int | None = None,
) -> str:
    """Copy the report tables into a new catalog `database` and return it as a source.

    Bookings, customers, relatives and addresses are bucketed by id; ids are unique, so the buckets
    are balanced. Bookings are sorted by date and test rows by booking, so report scans can skip
    most of both. This costs one shuffle up front and saves several in every downstream job.

    Choose `buckets` so that each bucket of the largest table is a few hundred megabytes. It
    defaults to the session's number of shuffle partitions.
    """
    tables = open_tables(spark, source)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql("CREATE DATABASE IDENTIFIER(?) LOCATION ?", args=[database, location])

    def write_table(name: str) -> None:
        df = tables[name]
        if name in TEST_ROW_PARENT_TABLES:
            keyed_df = df.withColumn("_near", shiftright("booking_id", _ID_BUCKET_BITS))
            df = (
                keyed_df.hint("rebalance", "_near")
                .drop("_near")
                .sortWithinPartitions("booking_id")
            )
        writer = df.write
        if name in (*BOOKING_TABLES, *LARGE_DIMENSIONS):
            writer = df.repartition(buckets, "id").write.bucketBy(buckets, "id")
            writer = writer.sortBy("booking_date" if name in BOOKING_TABLES else "id")
        writer.saveAsTable(f"{database}.{name}", format="parquet")

    run_concurrently(spark, REPORT_TABLES, write_table)
    return f"catalog:{database}"


def _with_booking_date(tables: Tables, name: str) -> DataFrame:
    """Add each test row's booking date, or null. Salting by row id also spreads duplicate rows."""
    tests_df = tables[name].withColumn("position", monotonically_increasing_id())
    bookings_df = tables[TEST_ROW_PARENT_TABLES[name]]
    lookup_columns = {"booking_date": "booking_date"}
    joined_df = salted_lookup_join(
        tests_df, "booking_id", bookings_df, lookup_columns, spread_by=["position"]
    )
    return joined_df.drop("position")
