"""Diagnostics for a rejected or slow refresh: source files, join key skew and Bloom filters."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, every, lit, when, xxhash64

from vialflow.functions.numbers import or_zero
from vialflow.operators.bloom import build_bloom_filter
from vialflow.operators.heavy_hitters import (
    MIN_DETECTABLE_SHARE,
    HotValues,
    heavy_hitters,
)
from vialflow.operators.joins import lookup_join, union_all
from vialflow.plans.bookings import all_bookings
from vialflow.plans.links import _NARROW_ROWS_FACTOR
from vialflow.sources.footers import SOUND, scan_footers
from vialflow.sources.schemas import LARGE_DIMENSIONS, TABLE_SCHEMAS
from vialflow.sources.tables import ParquetTables, Source, open_tables
from vialflow.storage import materialize


def source_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count rows and nulls for each declared column, grouped by schema validation `status`.

    The status is `sound`, `missing` or `mistyped`, reported with the actual type and the first
    invalid file. Unlike a refresh, the audit does not fail fast. It reads only Parquet footers,
    not row data; `nulls` is null if any footer lacks a null count.
    """
    tables = ParquetTables(spark, source)
    findings = scan_footers(
        spark, {name: tables.unchecked(name).inputFiles() for name in TABLE_SCHEMAS}
    )
    return findings.groupBy("table_name", "column_name", "status", "found_type").agg(
        F.sum("rows").alias("rows"),
        when(every(col("nulls").isNotNull()), F.sum("nulls")).alias("nulls"),
        F.min(when(col("status") != SOUND, col("file"))).alias("first_faulty_file"),
    )


def hot_booking_links(
    spark: SparkSession, source: Source, share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find the customer, family member and address keys used by at least `share` of all bookings.

    A null `id` represents bookings with a null foreign key, which skew a join like any hot key.
    A heavy-hitters sketch selects the candidates and only those are counted exactly, so shuffle
    size does not grow with key cardinality.
    """
    if share < MIN_DETECTABLE_SHARE:
        raise ValueError(
            f"the sketch may miss links with less than {MIN_DETECTABLE_SHARE} of the bookings"
        )
    bookings = all_bookings(open_tables(spark, source))
    total_bookings, *sketches = bookings.agg(
        count("*"),
        *[heavy_hitters(_NARROW_ROWS_FACTOR(name)) for name in LARGE_DIMENSIONS],
    ).first()
    candidates = [
        HotValues(
            {
                value: 1
                for value, estimate in sketch
                if estimate >= total_bookings * share
            }
        )
        .mark(
            bookings.select(
                lit(name).alias("table_name"), _NARROW_ROWS_FACTOR(name).alias("id")
            ),
            "id",
        )
        .filter("_pieces IS NOT NULL")
        for name, sketch in zip(LARGE_DIMENSIONS, sketches)
    ]
    key_counts = (
        union_all(candidates)
        .groupBy("table_name", "id")
        .agg(count("*").alias("bookings"))
    )
    return key_counts.filter(
        col("bookings") * share.denominator >= total_bookings * share.numerator
    )


def evaluate_bloom_filters(
    spark: SparkSession, source: Source, bits_per_key: Sequence[int] = (2, 4, 8, 16)
) -> DataFrame:
    """Evaluate Bloom filters of several sizes at selecting dimension rows used by live bookings.

    Each output row reports a table's referenced rows (`wanted`), false negatives (`lost`, always
    zero), unreferenced rows (`others`), and measured and expected false positive rates. Use it to
    tune `spark.vialflow.maxFilterBytes`, since every row that passes the filter is shuffled.
    """
    tables = open_tables(spark, source)
    key_hash = xxhash64("table_name", "id")

    def flag_referenced_ids(table_name: str) -> DataFrame:
        referenced_ids = (
            tables["bookings"]
            .select(_NARROW_ROWS_FACTOR(table_name).alias("id"))
            .distinct()
        )
        joined = lookup_join(
            tables[table_name].select("id"), "id", referenced_ids, {"link": "id"}
        )
        return joined.selectExpr(
            f"'{table_name}' AS table_name", "id", "link IS NOT NULL AS is_wanted"
        )

    dimension_rows = materialize(
        union_all(map(flag_referenced_ids, LARGE_DIMENSIONS)), "linked-rows"
    )
    referenced_rows = dimension_rows.filter("is_wanted")
    key_count = referenced_rows.count()

    def evaluate_filter(bits: int) -> DataFrame:
        bloom = build_bloom_filter(referenced_rows, key_hash, key_count, bits)
        filter_stats = {
            "bits_per_key": bits,
            "hashes": bloom.shape.hashes,
            "bytes": bloom.shape.bytes,
        }
        filter_stats["expected_rate"] = bloom.shape.false_positive_rate(key_count)
        passed_rows = bloom.passed(dimension_rows, key_hash).withColumn(
            "passed", lit(1)
        )
        results = [passed_rows, bloom.stopped(dimension_rows, key_hash)]
        return union_all(results).withColumns(
            {name: lit(value) for name, value in filter_stats.items()}
        )

    is_referenced = col("is_wanted")
    passed_flag = or_zero("passed")
    return (
        union_all(map(evaluate_filter, bits_per_key))
        .groupBy("table_name", "bits_per_key", "hashes", "bytes", "expected_rate")
        .agg(
            count_if(is_referenced).alias("wanted"),
            count_if(is_referenced & (passed_flag == 0)).alias("lost"),
            count_if(~is_referenced).alias("others"),
            avg(when(~is_referenced, passed_flag)).alias("measured_rate"),
        )
    )
