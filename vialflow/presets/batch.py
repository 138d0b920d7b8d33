"""Presets for batch jobs and date-dependent plans."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vialflow.jobs import (
    archive,
    backfill,
    drills,
    erasure,
    layout,
    merge,
    refresh,
    release,
    validation,
)
from vialflow.plans import (
    catalogue,
    changes,
    customers,
    dispatch,
    estimates,
    report,
    stages,
)
from vialflow.presets import COPIED_AT, RUN_DATE
from vialflow.sinks.dataset import publish_table
from vialflow.storage import new_scratch_path

# Fixed secret that makes trial releases reproducible. It is public and provides no security.
_TRIAL_SECRET = release.Secret(b"made up for trial runs only")


def booking_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.booking_report(spark, folder, RUN_DATE)


def booking_report_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the booking report from a bucketed copy of the tables."""
    database = f"vialflow_{uuid.uuid4().hex}"
    location = new_scratch_path(spark, "bucketed")
    return booking_report(
        spark, layout.lay_out_tables(spark, folder, database, location)
    )


def booking_report_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Build the booking report from a date-partitioned copy of the tables."""
    target = new_scratch_path(spark, "dated")
    return booking_report(spark, layout.partition_by_date(spark, folder, target))


def refresh_report(spark: SparkSession, folder: str) -> DataFrame:
    target = new_scratch_path(spark, "report")
    refresh.refresh_report(spark, folder, target, RUN_DATE)
    return refresh.read_report(spark, target)


def refresh_report_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the report for the run date, the next day and a far-future date with no bookings."""
    run_dates = [RUN_DATE, RUN_DATE + timedelta(days=1), date(2030, 1, 1)]
    return drills.rehearse_rollover(
        spark, folder, new_scratch_path(spark, "rollover"), run_dates
    )


def refresh_report_restart(spark: SparkSession, folder: str) -> DataFrame:
    return drills.rehearse_restart(
        spark, folder, new_scratch_path(spark, "restart"), RUN_DATE
    )


def overlapping_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    return drills.rehearse_overlap(
        spark, folder, new_scratch_path(spark, "overlap"), RUN_DATE
    )


def typed_report_workbook(spark: SparkSession, folder: str) -> DataFrame:
    target = new_scratch_path(spark, "workbook")
    refresh.refresh_workbook(spark, folder, target, RUN_DATE)
    return refresh.read_workbook_cells(spark, target)


def pseudonymised_booking_release(spark: SparkSession, folder: str) -> DataFrame:
    target = new_scratch_path(spark, "release")
    return release.release_bookings(spark, folder, target, _TRIAL_SECRET, RUN_DATE)


def lab_report_folders(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.publish_lab_reports(
        spark, folder, new_scratch_path(spark, "labs"), RUN_DATE
    )


def booking_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all months, then rebuild the current month."""
    target = new_scratch_path(spark, "backfill")
    backfill.backfill_report(spark, folder, target)
    backfill.rebuild_month(spark, folder, target, RUN_DATE)
    return backfill.read_backfill(spark, target)


def report_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return report.report_column_profile(spark, folder, RUN_DATE)


def merge_booking_changes(spark: SparkSession, folder: str) -> DataFrame:
    target = new_scratch_path(spark, "merged")
    merge.merge_booking_changes(spark, folder, target, COPIED_AT)
    return merge.read_merged_bookings(spark, target)


def archive_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Archive bookings more than a week old."""
    target = new_scratch_path(spark, "archive")
    archive.archive_bookings(
        spark, folder, target, before=RUN_DATE - timedelta(weeks=1)
    )
    return archive.booking_inventory(spark, target)


def erase_expired_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Erase personal data referenced only by bookings more than a year old."""
    target = new_scratch_path(spark, "erased")
    erasure.erase_personal_data(
        spark, folder, target, RUN_DATE.replace(year=RUN_DATE.year - 1)
    )
    return erasure.erasure_inventory(spark, target)


def booking_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_bookings(
        spark, folder, new_scratch_path(spark, "validation")
    )


def booking_versions(spark: SparkSession, folder: str) -> DataFrame:
    return publish_table(
        changes.booking_versions(spark, folder), new_scratch_path(spark, "versions")
    )


def report_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the report as of each morning from the start of the month to the run date."""
    return changes.report_history_replay(
        spark, folder, RUN_DATE.replace(day=1), RUN_DATE
    )


def report_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the report changes in the three hours after the snapshot."""
    return changes.report_delta(
        spark, folder, COPIED_AT, COPIED_AT + timedelta(hours=3)
    )


def feed_snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    return changes.feed_snapshot_drift(spark, folder, COPIED_AT)


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return stages.stage_funnel(spark, folder, RUN_DATE)


def phlebo_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return dispatch.assign_phlebos(spark, folder, RUN_DATE)


def patient_register(spark: SparkSession, folder: str) -> DataFrame:
    return customers.patient_register(spark, folder, RUN_DATE)


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_value(spark, folder, RUN_DATE)


def demographics_by_test(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.demographics_by_test(spark, folder, RUN_DATE)


def retest_reminders(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.retest_reminders(spark, folder, RUN_DATE)


def approx_patient_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Write the patient sketches, then read them back and merge them to estimate reach."""
    sketches_path = new_scratch_path(spark, "sketches")
    publish_table(estimates.build_patient_sketches(spark, folder), sketches_path)
    return estimates.estimate_patient_reach(spark, sketches_path)
