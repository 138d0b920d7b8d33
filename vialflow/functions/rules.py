"""Business rules as expressions over booking columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    datediff,
    lit,
    lower,
    nullif,
    nvl2,
    struct,
    try_element_at,
    when,
)

from vialflow.functions.text import non_empty

DEFAULT_BRAND = "Platform"

# Sentinel family_member_id indicating that the patient is the account holder.
ACCOUNT_HOLDER = 0

# Labels for booking_admin_type; {brand} is the name of the service.
CUSTOMER_TYPES = {
    1: "P1 - {brand} New",
    2: "P2 - {brand} Repeat",
    3: "L1 - Lab New",
    4: "L2 - Lab Repeat",
    5: "C - Corporate Lead",
}

# Labels for booking_tracking_id, in booking lifecycle order.
STAGES = {
    1: "Order Placed",
    2: "Phlebotomist Assigned",
    3: "Phlebotomist On The Way",
    4: "Phlebotomist Reached at Destination",
    5: "Phlebotomist Collection Received",
    6: "Phlebotomist Sample Submitted",
    7: "Reports Preparing",
    8: "Reports Submitted",
    9: "Order Completed",
}
STAGE_PLACED = 1
STAGE_ARRIVED = 4
STAGE_COLLECTED = 5
STAGE_REPORTED = 8
STAGE_COMPLETED = 9

# Channels for bookings without a promo category, keyed by attribution rule number.
LEAD_CHANNELS = {
    1: "Organic Lead",
    2: "Lab Lead",
    3: "Lab Lead by Admin",
    4: "Organic Lead by Admin",
}
CATEGORY_RULE = 5

# Booking columns required for channel attribution.
CHANNEL_COLUMNS = [
    "booking_by",
    "promocode",
    "total_admin_commission",
    "fixed_admin_commission",
]


def code_to_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, or to null if the code is unknown."""
    label_map = create_map(*[lit(item) for entry in labels.items() for item in entry])
    return try_element_at(label_map, code)


def customer_type(brand: str = DEFAULT_BRAND) -> Column:
    labels = {
        code: template.format(brand=brand) for code, template in CUSTOMER_TYPES.items()
    }
    return code_to_label(col("booking_admin_type"), labels)


def booking_stage() -> Column:
    return code_to_label(col("booking_tracking_id"), STAGES)


def has_known_stage() -> Column:
    return col("booking_tracking_id").between(STAGE_PLACED, STAGE_COMPLETED)


def is_cancelled() -> Column:
    """Check whether the booking is cancelled. A null status gives false, never null."""
    return lower("booking_status").eqNullSafe("cancelled")


def is_completed() -> Column:
    """Check whether the booking is completed. A null status gives false, never null."""
    return lower("booking_status").eqNullSafe("completed")


def relative_id() -> Column:
    """Return the patient's family member id, or null if the patient is the account holder."""
    return nullif("family_member_id", lit(ACCOUNT_HOLDER))


def patient_attribute(account_holder: Column, relative: Column) -> Column:
    """Select the account holder's or the relative's value, depending on who the patient is.

    An unknown relative gives null, since the account holder's value describes a different person.
    """
    return when(col("family_member_id") == ACCOUNT_HOLDER, account_holder).otherwise(
        relative
    )


def channel_rule() -> Column:
    """Return the booking's attribution rule number. Requires the promo code's `category_id`.

    If the service's only commission is the lab's flat fee, the lead is attributed to the lab.
    """
    booked_by = lower("booking_by")
    flat_fee_only = col("total_admin_commission") == col("fixed_admin_commission")
    return (
        when(col("category_id").isNotNull(), CATEGORY_RULE)
        .when(booked_by == "customer", 1)
        .when((booked_by == "lab") & flat_fee_only, 2)
        .when(booked_by == "admin", when(flat_fee_only, 3).otherwise(4))
        .otherwise(CATEGORY_RULE)
    )


def channel() -> Column:
    """Return the marketing channel. Requires the promo code's `category_id` and `category_name`."""
    return coalesce(code_to_label(channel_rule(), LEAD_CHANNELS), "category_name")


def booked_test_name() -> Column:
    """Return the lab's `title`, even if empty, falling back to the catalogue's `master_name`."""
    return coalesce("title", "master_name")


def booked_test_type() -> Column:
    """Return the test type from the same source as the test name, even if it is null there."""
    return nvl2("title", "lab_type", "master_type")


def lab_mrp() -> Column:
    """Return the list price minus the lab's discount."""
    return col("total_actual_amount") - col("discount_amount")


def lead_days() -> Column:
    """Return the lead time in calendar days from booking creation to the visit."""
    return datediff("booking_date", col("created_at").cast("date"))


def promo_code() -> Column:
    """Normalize the promo code for counting: lowercased but not trimmed, and null if empty."""
    return non_empty(lower("promocode"))


def creation_order() -> Column:
    """Return a sort key that orders bookings by creation time (nulls last), then by id."""
    return struct(col("created_at").isNull().alias("is_undated"), "created_at", "id")
