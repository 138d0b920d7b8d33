"""Customer and patient analytics: profiles, RFM scores, retention and rebooking."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    min_by,
    months_between,
    struct,
    when,
)

from vialflow.functions import rules
from vialflow.functions.clock import age_years, month_start, resolve_date
from vialflow.functions.nulls import all_not_null
from vialflow.functions.numbers import money_total, or_zero, to_cents
from vialflow.operators.ordered import first_per_group, build_ordered_groups
from vialflow.operators.ranks import cumulative_counts, quantile
from vialflow.plans import links
from vialflow.plans.bookings import PATIENT_KEY, all_bookings, unique_bookings
from vialflow.sources.tables import Source, Tables, open_tables
from vialflow.storage import materialize

# Maps booking_admin_type to its output column in `customer_type_mix`.
_TYPE_COLUMNS = {
    1: "platform_new",
    2: "platform_repeat",
    3: "lab_new",
    4: "lab_repeat",
    5: "corporate",
}
_NEW_TYPES = [1, 3]
_REPEAT_TYPES = [2, 4]

_MAX_SCORE = 5


def patient_register(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Return one row per patient with their age on `run_date`, visit summary and latest pincode."""
    tables = open_tables(spark, source)
    patients = (
        unique_bookings(tables)
        .filter(all_not_null(*PATIENT_KEY))
        .groupBy(*PATIENT_KEY)
        .agg(
            count("*").alias("bookings"),
            F.min("booking_date").alias("first_date"),
            F.max("booking_date").alias("last_date"),
            max_by("address_id", struct("booking_date", "id")).alias("address_id"),
        )
    )
    bookings = all_bookings(tables)
    hot_keys = links.find_booking_key_skew(bookings)
    enriched_patients = links.with_patient(patients, tables, hot_keys)
    return links.with_address(enriched_patients, tables, hot_keys).select(
        *PATIENT_KEY,
        "patient_name",
        col("patient_gender").alias("gender"),
        age_years(col("patient_dob"), resolve_date(spark, run_date)).alias("age"),
        "mobile_number",
        "bookings",
        "first_date",
        "last_date",
        "pincode",
    )


def customer_type_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly bookings by customer type, along with those mislabelled as new or repeat.

    A booking labelled new should be its customer's first, and one labelled repeat should not.
    """
    type_code = col("booking_admin_type")
    has_customer = col("customer_id").isNotNull()
    bookings = (
        unique_bookings(open_tables(spark, source))
        .filter(col("booking_date").isNotNull())
        .withColumn("booking_month", month_start(col("booking_date")))
        .select("id", "customer_id", "created_at", "booking_month", type_code)
    )
    monthly_counts = bookings.groupBy("booking_month").agg(
        *[
            count_if(type_code == value).alias(name)
            for value, name in _TYPE_COLUMNS.items()
        ],
        (count("*") - count_if(type_code.isin(*_TYPE_COLUMNS))).alias("unlabelled"),
        count_if(has_customer & type_code.isin(_NEW_TYPES)).alias("said_new"),
    )
    first_booking_counts = (
        first_per_group(
            bookings.filter(has_customer), ["customer_id"], rules.creation_order()
        )
        .groupBy("booking_month")
        .agg(
            count_if(type_code.isin(_NEW_TYPES)).alias("truly_new"),
            count_if(type_code.isin(_REPEAT_TYPES)).alias("false_repeat"),
        )
    )
    return monthly_counts.join(first_booking_counts, "booking_month", "left").select(
        "booking_month",
        *_TYPE_COLUMNS.values(),
        "unlabelled",
        (col("said_new") - or_zero("truly_new")).alias("false_new"),
        or_zero("false_repeat").alias("false_repeat"),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each monthly cohort of new customers with a visit in each later month.

    Bookings are pre-aggregated by customer and month, so even the largest account has only one row
    per month in its window partition.
    """
    active_months = (
        unique_bookings(open_tables(spark, source))
        .filter(all_not_null("customer_id", "booking_date") & ~rules.is_cancelled())
        .groupBy("customer_id", month_start(col("booking_date")).alias("month"))
        .agg(F.sum("total_paid_amount").alias("paid"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(count("*").alias("customers"), money_total("paid").alias("revenue"))
        # Every customer is active in their first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", col("customers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "customers",
            "cohort_size",
            "retention",
            "revenue",
        )
    )


def compute_customer_rfm(
    tables: Tables, run_date: date, *extra_aggs: Column
) -> DataFrame:
    """Compute `recency_days`, `bookings`, `revenue` and any `extra_aggs` for each customer.

    Only completed bookings dated on or before `run_date` are included.
    """
    is_eligible = (
        rules.is_completed()
        & all_not_null("customer_id")
        & (col("booking_date") <= run_date)
    )
    return (
        unique_bookings(tables)
        .filter(is_eligible)
        .groupBy("customer_id")
        .agg(
            datediff(lit(run_date), F.max("booking_date")).alias("recency_days"),
            count("*").alias("bookings"),
            money_total("total_paid_amount").alias("revenue"),
            *extra_aggs,
        )
    )


def customer_value(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and revenue, with their first channel.

    A score is the customer's quintile, based on how many customers rank strictly lower. This equals
    1 plus the number of exact quintile bounds exceeded, so no global ranking is needed.
    """
    tables = open_tables(spark, source)
    first_channel = min_by(struct(*rules.CHANNEL_COLUMNS), struct("booking_date", "id"))
    metrics = {
        "recency_score": -col("recency_days").cast("bigint"),
        "frequency_score": col("bookings"),
        "revenue_score": to_cents(col("revenue")),
    }
    customers = compute_customer_rfm(
        tables, resolve_date(spark, run_date), first_channel.alias("first")
    )
    customers = materialize(customers, "customers")

    unpivoted_metrics = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = [
        quantile("merit", Fraction(k, _MAX_SCORE)) for k in range(1, _MAX_SCORE)
    ]
    counts_by_metric = cumulative_counts(unpivoted_metrics, ["score"], "merit").groupBy(
        "score"
    )
    bounds = dict(counts_by_metric.agg(array(*quintiles)).collect())

    scores = [
        sum(
            [(metric > bound).cast("int") for bound in bounds.get(name, [])], lit(1)
        ).alias(name)
        for name, metric in metrics.items()
    ]
    return links.with_channel(customers.select("*", "first.*"), tables).select(
        "customer_id",
        col("channel").alias("first_channel"),
        "recency_days",
        "bookings",
        "revenue",
        *scores,
    )


def cancellation_recovery(
    spark: SparkSession, source: Source, within_hours: int = 168
) -> DataFrame:
    """Match each cancellation to the patient's next non-cancelled booking within `within_hours`.

    Each patient's bookings are scanned once in order, which avoids a self-join.
    """
    tables = open_tables(spark, source)
    is_cancelled = col("cancelled")
    detail_columns = ["id", "created_at", "lab_id", "total_paid_amount"]
    bookings = (
        unique_bookings(tables)
        .select(*PATIENT_KEY, *detail_columns, rules.is_cancelled().alias("cancelled"))
        .filter(is_cancelled | all_not_null(*PATIENT_KEY, "created_at"))
    )
    # Cancellations sort last on timestamp ties, so the next booking is strictly later.
    ordered_bookings = build_ordered_groups(
        bookings,
        PATIENT_KEY,
        ["created_at", "cancelled", "id"],
        sized_by=all_bookings(tables),
    )
    in_rebooking_window = col("next.created_at") <= col("created_at") + timedelta(
        hours=within_hours
    )
    return (
        ordered_bookings.with_next("next", when(~is_cancelled, struct(*detail_columns)))
        .rows.filter(is_cancelled)
        .withColumn("rebooked", when(in_rebooking_window, col("next")))
        .select(
            "id",
            col("total_paid_amount").alias("lost_amount"),
            col("rebooked.id").alias("rebooked_id"),
            col("rebooked.created_at").alias("rebooked_at"),
            col("rebooked.total_paid_amount").alias("rebooked_amount"),
            (col("lab_id") != col("rebooked.lab_id")).alias("changed_lab"),
        )
    )
