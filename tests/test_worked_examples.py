"""Tests against hand-computed results on small synthetic inputs, independent of the SQL definitions."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import (
    assert_same_rows,
    make_change_record,
    make_records,
    collect_rows,
    write_tables,
)
from vialflow.plans.catalogue import revenue_by_test
from vialflow.plans.changes import booking_versions, report_history_replay
from vialflow.plans.customers import (
    cancellation_recovery,
    cohort_retention,
    customer_value,
)
from vialflow.plans.revenue import revenue_rollup

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def test_rollup_sums_each_level_and_distinguishes_null_keys_from_subtotals(
    spark, tmp_path
):
    columns = "id booking_date city_id lab_id total_actual_amount discount_amount total_paid_amount"
    source = write_tables(
        tmp_path,
        bookings=make_records(
            columns,
            (1, "2025-01-05", 1, 1, 100, 10, 90),
            (2, "2025-01-31", 1, None, 50, None, 45),
        ),
        history_bookings=make_records(columns, (1, "2025-02-01", 1, 1, 20, 25, None)),
    )
    output_columns = [
        "depth",
        "booking_month",
        "city_id",
        "lab_id",
        "bookings",
        "lab_mrp",
        "revenue",
    ]
    assert_same_rows(
        collect_rows(revenue_rollup(spark, source), *output_columns),
        [
            (3, JANUARY, 1, 1, 1, 90, 90),
            (3, JANUARY, 1, None, 1, 0, 45),
            (3, FEBRUARY, 1, 1, 1, -5, 0),
            (2, JANUARY, 1, None, 2, 90, 135),
            (2, FEBRUARY, 1, None, 1, -5, 0),
            (1, JANUARY, None, None, 2, 90, 135),
            (1, FEBRUARY, None, None, 1, -5, 0),
            (0, None, None, None, 3, 85, 135),
        ],
    )


def test_cohort_starts_at_first_non_cancelled_booking(spark, tmp_path):
    columns = "id customer_id booking_date booking_status total_paid_amount"
    live_rows = [
        (1, 1, "2025-01-31", None, 10),
        (2, 1, "2025-03-01", "completed", 20),
        (3, 1, "2025-03-30", "pending", None),
        (4, 2, "2025-01-01", "completed", 5),
        (5, 3, "2025-01-10", "Cancelled", 99),
        (6, 3, "2025-02-10", "completed", 7),
    ]
    superseded = make_records(columns, (6, 3, "2024-12-01", "completed", 1000))
    source = write_tables(
        tmp_path,
        bookings=make_records(columns, *live_rows),
        history_bookings=superseded,
    )
    assert_same_rows(
        collect_rows(cohort_retention(spark, source)),
        [
            (JANUARY, 0, 2, 2, 1.0, 15),
            (JANUARY, 2, 1, 2, 0.5, 20),
            (FEBRUARY, 0, 1, 1, 1.0, 7),
        ],
    )


def test_rfm_scores_count_strictly_lower_ranked_customers(spark, tmp_path):
    bookings = make_records(
        "id customer_id booking_date booking_status total_paid_amount booking_by",
        (2, 1, "2025-02-01", "completed", 10, "customer"),
        (1, 1, "2025-02-01", "Completed", 20, "admin"),
        (3, 2, "2025-02-28", "completed", None, "customer"),
        (4, 3, "2025-02-18", "completed", 30, "agency"),
        (5, 3, "2025-03-01", "completed", 500, "customer"),
        (6, 4, "2025-02-01", "confirmed", 500, "customer"),
    )
    source = write_tables(tmp_path, bookings=bookings)
    # With three customers, ranking above zero, one or two others scores 1, 2 or 4 respectively.
    assert_same_rows(
        collect_rows(customer_value(spark, source, date(2025, 2, 28))),
        [
            (1, "Organic Lead by Admin", 27, 2, 30, 1, 4, 2),
            (2, "Organic Lead", 0, 1, 0, 4, 1, 1),
            (3, None, 10, 1, 30, 2, 1, 2),
        ],
    )


def test_cancellation_recovery_matches_patients_next_booking_within_a_week(
    spark, tmp_path
):
    bookings = make_records(
        "id customer_id family_member_id created_at booking_status lab_id total_paid_amount",
        (1, 1, 0, "2025-01-01 10:00", "cancelled", 1, 100),
        (2, 1, 0, "2025-01-01 10:00", "pending", 1, 1),
        (3, 1, 5, "2025-01-02 10:00", "pending", 1, 2),
        (4, 1, 0, "2025-01-03 10:00", "CANCELLED", 2, 200),
        (6, 1, 0, "2025-01-08 10:00", None, 1, 3),
        (5, 1, 0, "2025-01-08 10:00", None, 2, 80),
        (7, 2, 0, "2025-01-01 10:00", "cancelled", 1, 300),
        (8, 2, 0, "2025-01-08 10:00:00.000001", "pending", 1, 4),
    )
    rebooked = (5, datetime(2025, 1, 8, 10), 80)
    assert_same_rows(
        collect_rows(
            cancellation_recovery(spark, write_tables(tmp_path, bookings=bookings))
        ),
        [
            (1, 100, *rebooked, True),
            (4, 200, *rebooked, False),
            (7, 300, None, None, None, None),
        ],
    )


def test_revenue_allocation_assigns_remainder_cents_to_first_test(spark, tmp_path):
    source = write_tables(
        tmp_path,
        bookings=make_records("id total_paid_amount", (1, "100.00"), (2, "7.00")),
        history_bookings=make_records("id total_paid_amount", (1, "-0.05")),
        booking_tests=make_records(
            "booking_id test_id", (1, 1), (1, 2), (1, 2), (1, 9), (2, None)
        ),
        history_booking_tests=make_records("booking_id test_id", (1, 2), (1, 3)),
        lab_tests=make_records("id test_and_package_id", (1, 10), (2, 20), (3, 10)),
        tests_and_packages_masters=make_records("id name", (10, "Iron"), (20, "Zinc")),
    )
    assert_same_rows(
        collect_rows(revenue_by_test(spark, source)),
        [
            (10, "Iron", 2, Decimal("33.34") - Decimal("0.02")),
            (20, "Zinc", 2, Decimal("33.33") - Decimal("0.03")),
            (None, None, 2, Decimal("33.33") + 7),
        ],
    )


def test_scd2_versions_open_on_tracked_changes_and_close_on_delete(spark, tmp_path):
    def at_hour(hour):
        return datetime(2025, 2, 1, hour)

    changes = [
        make_change_record(5, 1, "insert", at_hour(5), phlebo_id=7),
        make_change_record(1, 1, "insert", at_hour(1)),
        make_change_record(2, 1, "update", at_hour(2), booking_note="not tracked"),
        make_change_record(3, 1, "update", at_hour(3), phlebo_id=7),
        make_change_record(3, 1, "update", at_hour(3), phlebo_id=7),
        make_change_record(4, 1, "delete", at_hour(3), phlebo_id=7),
    ]
    versions = booking_versions(spark, write_tables(tmp_path, booking_changes=changes))
    assert_same_rows(
        collect_rows(
            versions, "version_no", "change_id", "valid_from", "valid_to", "is_current"
        ),
        [
            (1, 1, at_hour(1), at_hour(3), False),
            (2, 3, at_hour(3), at_hour(3), False),
            (3, 5, at_hour(5), None, True),
        ],
    )


def test_history_replay_uses_state_as_of_6am_each_day(spark, tmp_path):
    changes = [
        make_change_record(
            1, 1, "insert", "2025-02-01 06:00:00", booking_date="2025-02-02"
        ),
        make_change_record(
            2,
            1,
            "update",
            "2025-02-01 06:00:01",
            booking_date="2025-02-04",
            phlebo_id=7,
        ),
        make_change_record(
            3, 1, "delete", "2025-02-03 12:00:00", booking_date="2025-02-04"
        ),
        make_change_record(
            4,
            2,
            "insert",
            "2025-01-20",
            booking_date="2025-02-02",
            booking_tracking_id=1,
        ),
    ]
    source = write_tables(tmp_path, booking_changes=changes)
    replay_df = report_history_replay(spark, source, FEBRUARY, date(2025, 2, 28))
    assert_same_rows(
        collect_rows(
            replay_df.selectExpr("day(run_date)", "id", "phlebo_id", "booking_stage")
        ),
        [
            (1, 1, None, None),
            (3, 1, 7, None),
            *[(day, 2, None, "Order Placed") for day in (1, 2)],
        ],
    )
