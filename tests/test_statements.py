"""Tests that each batch result expressible in SQL matches its reference SQL definition."""

import inspect
from datetime import date

import pytest
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, collect_rows
from vialflow.plans import (
    baskets,
    catalogue,
    changes,
    customers,
    diagnostics,
    dispatch,
    identity,
    integrity,
    quality,
    report,
    revenue,
    stages,
)
from vialflow.presets import batch, steps
from vialflow.statements import load_statement

RESULTS = [
    baskets.frequent_test_bundles,
    baskets.pair_affinity,
    batch.archive_bookings,
    batch.booking_report,
    batch.booking_report_backfill,
    batch.booking_report_bucketed,
    batch.booking_report_partitioned,
    batch.booking_validation,
    batch.booking_versions,
    batch.customer_value,
    batch.demographics_by_test,
    batch.erase_expired_personal_data,
    batch.feed_snapshot_drift,
    batch.lab_report_folders,
    batch.merge_booking_changes,
    batch.overlapping_refreshes,
    batch.patient_register,
    batch.refresh_report,
    batch.refresh_report_restart,
    batch.refresh_report_rollover,
    batch.report_column_profile,
    batch.report_delta,
    batch.report_history_replay,
    batch.retest_reminders,
    batch.stage_funnel,
    batch.typed_report_workbook,
    catalogue.catalogue_title_matching,
    catalogue.revenue_by_test,
    catalogue.top_tests_by_city,
    changes.booking_reschedules,
    customers.cancellation_recovery,
    customers.cohort_retention,
    customers.customer_type_mix,
    diagnostics.hot_booking_links,
    diagnostics.source_file_audit,
    dispatch.booking_pace,
    dispatch.peak_concurrent_visits,
    dispatch.phlebo_punctuality,
    dispatch.phlebo_run_sheet,
    dispatch.pincode_demand,
    dispatch.slot_demand,
    identity.customer_identity_clusters,
    integrity.dangling_references,
    quality.amount_outliers,
    quality.duplicate_bookings,
    quality.history_live_overlap,
    quality.promocode_conflicts,
    quality.revenue_reconciliation,
    quality.shared_family_members,
    report.booked_test_lines,
    report.booking_channels,
    revenue.channel_revenue_monthly,
    revenue.creator_scorecard,
    revenue.daily_revenue_trend,
    revenue.lab_branch_bookings,
    revenue.promocode_performance,
    revenue.revenue_rollup,
    stages.stage_durations,
]

# These depend on statistics from an earlier pass or on output directories; empty input has neither.
MULTI_PASS_RESULTS = [
    baskets.frequent_test_bundles,
    baskets.pair_affinity,
    batch.archive_bookings,
    batch.booking_report_backfill,
    batch.booking_report_partitioned,
    batch.booking_validation,
    batch.customer_value,
    batch.lab_report_folders,
    batch.merge_booking_changes,
    batch.typed_report_workbook,
    diagnostics.hot_booking_links,
    diagnostics.source_file_audit,
    identity.customer_identity_clusters,
    integrity.dangling_references,
]

STEPS = [
    step
    for name, step in inspect.getmembers(steps, inspect.isfunction)
    if step.__module__ == steps.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("result", [steps.sort_by_date, batch.booking_report])
def test_rows_are_sorted_by_date_then_id(spark, sample, configure, result):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = collect_rows(result(spark, sample), "booking_date", "id")
    assert rows == sorted(rows, key=lambda row: (row[0] or date.min, row[1]))
    assert rows != sorted(rows, key=lambda row: row[1])


@pytest.mark.parametrize(
    "result",
    [stages.stage_durations, identity.customer_identity_clusters, batch.customer_value],
)
def test_result_matches_sql_after_losing_cache_and_shuffle_output(
    spark, awkward, configure, result
):
    configure(LARGE_SCALE_CONF)
    result_df = result(spark, awkward)
    result_df.collect()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, awkward, load_statement(result.__name__))
