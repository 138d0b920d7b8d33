"""Predict booking cancellation risk, so that staff can confirm high-risk bookings first."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log1p, lower, trim, weekday, when

from vialflow.functions import rules
from vialflow.functions.clock import time_parts
from vialflow.models.chance import train_classifier, with_probability
from vialflow.plans.bookings import unique_bookings
from vialflow.sources.tables import Source, open_tables


def train_cancellation_model(
    spark: SparkSession, source: Source, model_folder: str, before: date
) -> None:
    """Train on the completed or cancelled bookings dated earlier than `before`."""
    labelled_bookings = _bookings(spark, source).filter(
        (col("booking_date") < before) & col("was_cancelled").isNotNull()
    )
    train_classifier(labelled_bookings, _features(), "was_cancelled", model_folder)


def predict_cancellation_risk(
    spark: SparkSession, source: Source, model_folder: str, since: date
) -> DataFrame:
    """Return the `risk` of each booking dated `since` or later, with its outcome if known."""
    bookings = _bookings(spark, source).filter(col("booking_date") >= since)
    return with_probability(bookings, _features(), "risk", model_folder).select(
        "id", "booking_date", "was_cancelled", "risk"
    )


def _bookings(spark: SparkSession, source: Source) -> DataFrame:
    label = when(rules.is_cancelled(), True).when(rules.is_completed(), False)
    return unique_bookings(open_tables(spark, source)).withColumn(
        "was_cancelled", label
    )


def _features() -> dict[str, Column]:
    """Return the feature expressions, using only data available at booking time."""
    hour, _ = time_parts(col("booking_time"))
    booked_by = lower(trim("booking_by"))
    return {
        "log_lead_days": log1p(greatest(rules.lead_days(), lit(0))),
        "lead_unknown": rules.lead_days().isNull() | (rules.lead_days() < 0),
        "in_afternoon": hour.between(12, 16),
        "in_evening": hour.between(17, 23),
        "at_weekend": weekday("booking_date") >= 5,
        "with_promocode": col("promocode") != "",
        "with_coins": col("redeem_coin") > 0,
        "for_relative": col("family_member_id") != rules.ACCOUNT_HOLDER,
        **{f"by_{role}": booked_by == role for role in ("customer", "lab", "admin")},
        **{
            f"type_{code}": col("booking_admin_type") == code
            for code in rules.CUSTOMER_TYPES
        },
    }
