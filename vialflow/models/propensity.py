"""Predict repeat-booking propensity, so that promo codes can target customers likely to churn."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from vialflow.functions.nulls import all_not_null
from vialflow.models.chance import train_classifier, with_probability
from vialflow.plans.bookings import unique_bookings
from vialflow.sources.tables import Source, open_tables

HORIZON_DAYS = 60


def train_propensity_model(
    spark: SparkSession, source: Source, model_folder: str, before: date
) -> None:
    """Train on bookings created before `before`, using the last `HORIZON_DAYS` for labels."""
    histories = _build_customer_histories(
        spark, source, before - timedelta(HORIZON_DAYS)
    )
    train_classifier(histories, _features(), "booked_again", model_folder)


def predict_repeat_propensity(
    spark: SparkSession, source: Source, model_folder: str, on: date
) -> DataFrame:
    """Predict each customer's probability of booking within `HORIZON_DAYS` from `on`.

    Features use only earlier bookings. `booked_again` is the outcome observed so far, and is not
    used for scoring.
    """
    histories = _build_customer_histories(spark, source, on)
    return with_probability(histories, _features(), "propensity", model_folder).select(
        "customer_id", "past_bookings", "recency_days", "booked_again", "propensity"
    )


def _build_customer_histories(
    spark: SparkSession, source: Source, on: date
) -> DataFrame:
    """Aggregate each customer's history as of the start of `on`, with a `booked_again` label."""
    created_on = col("created_at").cast("date")
    days_ago = when(created_on < on, datediff(lit(on), created_on))
    return (
        unique_bookings(open_tables(spark, source))
        .filter(
            all_not_null("customer_id") & (created_on < on + timedelta(HORIZON_DAYS))
        )
        .groupBy("customer_id")
        .agg(
            count(days_ago).alias("past_bookings"),
            count_if(days_ago <= 2 * HORIZON_DAYS).alias("recent_bookings"),
            F.min(days_ago).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            F.max(created_on >= on).alias("booked_again"),
        )
        .filter(col("past_bookings") > 0)
    )


def _features() -> dict[str, Column]:
    """Return the feature expressions. Durations are rounded up to weeks to reduce cardinality."""
    return {
        "log_bookings": log("past_bookings"),
        "log_recent_bookings": log1p("recent_bookings"),
        "root_recency": sqrt(ceil(col("recency_days") / 7)),
        "root_tenure": sqrt(ceil(col("tenure_days") / 7)),
        "came_back_before": col("tenure_days") > col("recency_days"),
    }
