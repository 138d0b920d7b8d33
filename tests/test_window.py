"""Tests for the Bloom filter, the heavy-hitters sketch and the stored window that uses both."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_rows,
    get_shuffle_stats,
    started_jobs,
)
from vialflow.operators.bloom import (
    DEFAULT_MAX_BYTES,
    MAX_BYTES_SETTING,
    FilterShape,
    build_bloom_filter,
)
from vialflow.operators.heavy_hitters import (
    MIN_DETECTABLE_SHARE,
    HotValues,
    heavy_hitters,
)
from vialflow.operators.joins import lookup_join
from vialflow.operators.skew import GROUP_ROWS_SETTING, salted_lookup_join
from vialflow.plans.bookings import all_bookings
from vialflow.plans.diagnostics import hot_booking_links, evaluate_bloom_filters
from vialflow.plans.links import find_booking_key_skew
from vialflow.plans.report import booking_report
from vialflow.plans.window import store_window
from vialflow.presets import RUN_DATE
from vialflow.sources.tables import open_tables


@pytest.mark.parametrize(
    "keys, hashes, most_rate",
    [(20_000, 8, 0.0015), (32_768, 8, 0.0015), (65_536, 6, 0.026), (131_072, 3, 0.16)],
)
def test_bloom_filter_false_positive_rate_by_load(
    spark, configure, keys, hashes, most_rate
):
    configure({MAX_BYTES_SETTING: 64 << 10})
    key, num_absent = xxhash64("id"), 400_000
    bloom = build_bloom_filter(spark.range(keys), key, keys)
    counts_df = (
        bloom.passed(spark.range(keys + num_absent), key)
        .groupBy(col("id") < keys)
        .count()
    )
    counts = dict(collect_rows(counts_df))
    assert counts[True] == keys and counts[False] / num_absent < most_rate
    assert counts[False] / num_absent == pytest.approx(
        bloom.shape.false_positive_rate(keys), rel=0.25
    )
    assert bloom.shape.hashes == hashes and bloom.shape.bytes <= 64 << 10


@pytest.mark.parametrize("claimed", [0, 10, 10**12])
def test_bloom_filter_has_no_false_negatives_with_wrong_size_estimate(
    spark, configure, claimed
):
    configure({MAX_BYTES_SETTING: 256})
    df, key = spark.range(20_000), xxhash64("id")
    assert build_bloom_filter(df, key, claimed).stopped(df, key).isEmpty()
    assert build_bloom_filter(df.limit(0), key, claimed).passed(df, key).isEmpty()


def test_default_size_limit_gives_documented_false_positive_rates():
    for millions, expected_rate in [(33, 1 / 1100), (67, 0.023), (134, 0.15)]:
        shape = FilterShape.for_keys(millions * 10**6, DEFAULT_MAX_BYTES)
        assert shape.bytes <= DEFAULT_MAX_BYTES
        assert shape.false_positive_rate(millions * 10**6) == pytest.approx(
            expected_rate, rel=0.1
        )


def test_heavy_hitters_finds_all_values_at_min_detectable_share(spark):
    period = int(1 / MIN_DETECTABLE_SHARE)
    value_expr = f"IF(id % {period} < 225, nullif(id % {period}, 0), id) AS value"
    df = spark.range(4000 * period, numPartitions=16).selectExpr(value_expr)
    estimates = dict(df.agg(heavy_hitters(col("value"))).first()[0])
    assert all(4000 <= estimates[value] < 6000 for value in [None, *range(1, 225)])


def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(spark, configure):
    configure({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": False})
    min_long = -(2**63)
    df = spark.range(3000).selectExpr(
        "id", f"array(NULL, {min_long}L, id)[id % 3] AS key"
    )
    hot_keys = HotValues.above(50, df.agg(heavy_hitters(col("key"))).first()[0])
    lookup_df = df.select(col("key").alias("id")).distinct()
    salted_df = salted_lookup_join(
        df, "key", lookup_df, {"name": "id"}, spread_by=["id"], large=hot_keys
    )
    assert hot_keys.pieces == {None: 20, min_long: 20}
    assert_same_rows(
        collect_rows(salted_df),
        collect_rows(lookup_join(df, "key", lookup_df, {"name": "id"})),
    )
    partition_sizes = Counter(
        pid for _, pid in collect_rows(salted_df.select("name", spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 750


def test_store_window_detects_hot_join_keys_in_same_job(spark, sample, configure):
    configure({GROUP_ROWS_SETTING: 30})
    tables = open_tables(spark, sample)
    bookings = all_bookings(tables)
    with started_jobs(spark) as jobs:
        window = store_window(bookings, tables)
    expected = {
        name: dict(collect_rows(skew_df))
        for name, skew_df in find_booking_key_skew(bookings).items()
    }
    assert len(jobs) == 1 and all(expected.values())
    assert {name: hot_keys.pieces for name, hot_keys in window.hot.items()} == expected


def test_report_planning_runs_one_job_and_builds_one_bloom_filter(spark, sample):
    with started_jobs(spark) as jobs:
        report = booking_report(spark, sample, RUN_DATE)
    shuffles = [
        columns
        for columns, _ in get_shuffle_stats(report)
        if "_groupingexpression" in columns
    ]
    assert (
        len(jobs) == 1
        and len([columns for columns in shuffles if "bit_or" in columns]) == 1
    )


def test_measured_false_positive_rates_match_expected(spark, large_sample, empty):
    rates = evaluate_bloom_filters(spark, large_sample).collect()
    assert len(rates) == 12 and all(row.wanted and not row.lost for row in rates)
    for row in rates:
        assert row.measured_rate == pytest.approx(row.expected_rate, rel=0.2, abs=0.001)
    assert evaluate_bloom_filters(spark, empty).isEmpty()


def test_hot_booking_links_rejects_share_below_detection_limit(spark, sample):
    with pytest.raises(ValueError, match="may miss"):
        hot_booking_links(spark, sample, Fraction(1, 10_000))
