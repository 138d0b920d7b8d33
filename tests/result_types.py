"""Expected column types of each result, in column order. Downstream consumers rely on these."""

RESULT_TYPES = {
    "amount_outliers": "string bigint bigint decimal(12,2) decimal(12,2) decimal(12,2) string",
    "archive_bookings": "string bigint date string decimal(12,2) bigint",
    "booked_test_lines": "string bigint date bigint bigint bigint string string",
    "booking_channels": "string bigint bigint int string",
    "booking_pace": "bigint date int bigint bigint double",
    "booking_report": (
        "bigint date bigint timestamp_ntz string string string bigint string string string string"
        " string string string string string string string string string string string string"
        " string decimal(12,2) decimal(12,2) decimal(13,2) decimal(12,2) decimal(12,2)"
        " decimal(12,2)"
    ),
    "booking_report_backfill": (
        "string bigint date bigint timestamp_ntz string string string bigint string string string"
        " string string string string string string string string string string string string"
        " string string decimal(12,2) decimal(12,2) decimal(13,2) decimal(12,2) decimal(12,2)"
        " decimal(12,2)"
    ),
    "booking_reschedules": "bigint bigint bigint date date int timestamp_ntz",
    "booking_validation": "string bigint boolean string",
    "booking_versions": (
        "bigint int bigint date bigint bigint int string timestamp_ntz timestamp_ntz boolean"
    ),
    "cancellation_recovery": "bigint decimal(12,2) bigint timestamp_ntz decimal(12,2) boolean",
    "catalogue_title_matching": "bigint string bigint int bigint",
    "channel_revenue_monthly": (
        "date string bigint bigint decimal(22,2) decimal(22,2) double decimal(22,2)"
    ),
    "cohort_retention": "date int bigint bigint double decimal(22,2)",
    "creator_scorecard": "date bigint string bigint bigint decimal(22,2) int",
    "customer_identity_clusters": "bigint bigint bigint bigint",
    "customer_type_mix": "date bigint bigint bigint bigint bigint bigint bigint bigint",
    "customer_value": "bigint string int bigint decimal(22,2) int int int",
    "daily_revenue_trend": (
        "bigint date bigint decimal(22,2) decimal(22,2) decimal(22,2) decimal(22,2)"
    ),
    "dangling_references": "string string bigint bigint bigint bigint bigint",
    "demographics_by_test": "bigint string int bigint bigint",
    "duplicate_bookings": "bigint bigint bigint date decimal(12,2)",
    "erase_expired_personal_data": "string bigint boolean int",
    "feed_snapshot_drift": "bigint bigint string string",
    "frequent_test_bundles": "string int bigint double",
    "history_live_overlap": "bigint string bigint bigint bigint decimal(12,2) decimal(12,2)",
    "hot_booking_links": "string bigint bigint",
    "lab_branch_bookings": "bigint bigint string boolean bigint bigint decimal(22,2)",
    "lab_report_folders": "bigint string bigint bigint decimal(22,2)",
    "merge_booking_changes": (
        "bigint date bigint timestamp_ntz bigint bigint bigint bigint bigint bigint bigint string"
        " bigint int int string string string string decimal(12,2) decimal(12,2) decimal(12,2)"
        " decimal(12,2) decimal(12,2) decimal(12,2) decimal(12,2)"
    ),
    "overlapping_refreshes": "string int string string string string",
    "pair_affinity": "bigint bigint bigint double double double",
    "patient_register": "bigint bigint string string bigint string bigint date date string",
    "peak_concurrent_visits": "bigint date bigint bigint bigint",
    "phlebo_punctuality": "bigint string bigint bigint bigint bigint bigint",
    "phlebo_run_sheet": "bigint bigint string date bigint int string bigint boolean",
    "pincode_demand": "string bigint bigint bigint decimal(22,2) bigint double",
    "promocode_conflicts": "string string bigint bigint bigint bigint decimal(22,2)",
    "promocode_performance": (
        "string string bigint bigint decimal(22,2) decimal(22,2) bigint bigint"
    ),
    "refresh_report": (
        "string string string string string string string string string string string string"
        " string string string string string string string string string string string string"
        " string string string string string string string"
    ),
    "refresh_report_restart": "string string string string string",
    "refresh_report_rollover": "date bigint bigint int date date decimal(22,2)",
    "report_column_profile": "string string bigint bigint bigint bigint int",
    "report_delta": "bigint string string",
    "report_history_replay": "date bigint date bigint bigint string string",
    "retest_reminders": "bigint bigint bigint string bigint date int date",
    "revenue_by_test": "bigint string bigint decimal(22,2)",
    "revenue_reconciliation": (
        "string bigint bigint decimal(13,2) decimal(22,2) decimal(12,2) decimal(22,2) string"
    ),
    "revenue_rollup": (
        "int date bigint bigint bigint decimal(22,2) decimal(22,2) decimal(22,2) decimal(22,2)"
        " decimal(22,2) decimal(22,2) decimal(22,2)"
    ),
    "shared_family_members": "bigint string bigint bigint bigint bigint",
    "slot_demand": "bigint date string string bigint bigint bigint bigint",
    "source_file_audit": "string string string string bigint bigint string",
    "stage_durations": "bigint int bigint double bigint bigint",
    "stage_funnel": "bigint int string bigint bigint bigint bigint double",
    "stream_assignment_alerts": "bigint timestamp_ntz timestamp_ntz boolean",
    "stream_booking_enrichment": (
        "bigint bigint date string string string string string string string string"
    ),
    "stream_booking_sessions": "bigint timestamp_ntz timestamp_ntz bigint bigint decimal(22,2)",
    "stream_change_ingest": "bigint bigint string timestamp_ntz bigint boolean",
    "stream_hourly_intake": "timestamp_ntz bigint bigint bigint decimal(22,2)",
    "stream_live_report": (
        "bigint date bigint timestamp_ntz string string string bigint string string string string"
        " string string string string string string string string string string string string"
        " string decimal(12,2) decimal(12,2) decimal(13,2) decimal(12,2) decimal(12,2)"
        " decimal(12,2)"
    ),
    "stream_promocode_bursts": "timestamp_ntz string bigint bigint decimal(22,2)",
    "stream_report_rollover": (
        "string bigint date bigint timestamp_ntz string string string bigint string string string"
        " string string string string string string string string string string string string"
        " string string decimal(12,2) decimal(12,2) decimal(13,2) decimal(12,2) decimal(12,2)"
        " decimal(12,2)"
    ),
    "stream_slot_load": "bigint date string bigint bigint",
    "stream_test_lists": "bigint bigint string string",
    "top_tests_by_city": "bigint int string string bigint double",
    "typed_report_workbook": "bigint int string string decimal(22,2) string",
}
RESULT_TYPES["booking_report_bucketed"] = RESULT_TYPES["booking_report"]
RESULT_TYPES["booking_report_partitioned"] = RESULT_TYPES["booking_report"]
