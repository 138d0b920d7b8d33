"""Revenue by branch, month, channel, day, staff member and promo code.

Window functions in this module run over aggregated data, whose size depends on the date range and
the number of cities, channels or staff, not on the number of bookings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping_id,
    lag,
    lead,
    lower,
    min_by,
    rank,
    sequence,
    struct,
    try_divide,
    when,
)

from vialflow.functions import rules
from vialflow.functions.clock import date_shift, month_start
from vialflow.functions.nulls import all_not_null
from vialflow.functions.numbers import MONEY_TOTAL, money_total, or_zero
from vialflow.plans import links
from vialflow.plans.bookings import all_bookings, unique_bookings
from vialflow.sources.tables import Source, open_tables


def lab_branch_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bookings, customers and revenue per lab branch, including unknown and null ones."""
    tables = open_tables(spark, source)
    branch_totals = (
        all_bookings(tables)
        .groupBy("lab_id", "lab_branch_id")
        .agg(_bookings(), _distinct_customers(), _total_revenue())
    )
    return links.with_lab_branch(links.with_lab(branch_totals, tables), tables).select(
        "lab_id",
        "lab_branch_id",
        "lab_name",
        "branch_known",
        "bookings",
        "customers",
        "revenue",
    )


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the report amounts and commission by month, city and lab, with subtotals.

    `depth` is the number of columns a row is grouped by, which distinguishes a subtotal from a
    null in the data. Subtotals are computed from pre-aggregated groups rather than raw bookings.
    """
    group_cols = ["booking_month", "city_id", "lab_id"]
    amounts = {
        "actual_amount": "total_actual_amount",
        "lab_discount": "discount_amount",
        "lab_mrp": rules.lab_mrp(),
        "promocode_discount": "promocode_discount_amount",
        "coins_discount": "redeem_coin",
        "revenue": "total_paid_amount",
        "commission": "total_admin_commission",
    }
    return (
        all_bookings(open_tables(spark, source))
        .withColumn("booking_month", month_start(col("booking_date")))
        .groupBy(*group_cols)
        .agg(
            _bookings(),
            *[F.sum(amount).alias(name) for name, amount in amounts.items()],
        )
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("bookings").alias("bookings"),
            *[money_total(name).alias(name) for name in amounts],
        )
        .select("depth", *group_cols, "bookings", *amounts)
    )


def channel_revenue_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly volume, promo cost and revenue per marketing channel.

    Includes each channel's share of the month's revenue and its month-over-month change.
    """
    tables = open_tables(spark, source)
    monthly_totals = (
        links.with_channel(
            all_bookings(tables).filter(col("booking_date").isNotNull()), tables
        )
        .groupBy(month_start(col("booking_date")).alias("booking_month"), "channel")
        .agg(
            _bookings(),
            _distinct_customers(),
            _total_promocode_discount(),
            _total_revenue(),
        )
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy("booking_month"))
    previous = lag(struct("booking_month", "revenue")).over(
        Window.partitionBy("channel").orderBy("booking_month")
    )
    revenue_change = when(
        previous["booking_month"] == add_months("booking_month", -1),
        col("revenue") - previous["revenue"],
    )
    return monthly_totals.withColumns(
        {
            "revenue_share": try_divide(col("revenue").cast("double"), total_revenue),
            "revenue_change": revenue_change.cast(MONEY_TOTAL),
        }
    )


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily bookings and revenue per city, with rolling, month-to-date and lagged revenue.

    Dates with no bookings between a city's first and last booking date are filled with zeros.
    """
    city_window = Window.partitionBy("city_id").orderBy("booking_date")
    daily_totals = (
        all_bookings(open_tables(spark, source))
        .filter(col("booking_date").isNotNull())
        .groupBy("city_id", "booking_date")
        .agg(_bookings(), _total_revenue())
        .withColumn("until", date_shift(lead("booking_date").over(city_window), -1))
    )
    # Fill date gaps by expanding each booking date to include the empty days before the next one.
    date_range = sequence("booking_date", coalesce("until", "booking_date"))
    has_data = col("day") == col("booking_date")
    gap_filled = daily_totals.withColumn("day", explode(date_range)).select(
        "city_id",
        col("day").alias("booking_date"),
        *[
            or_zero(when(has_data, col(name))).alias(name)
            for name in ("bookings", "revenue")
        ],
    )
    week_window = city_window.rowsBetween(-6, Window.currentRow)
    month_window = city_window.partitionBy("city_id", month_start(col("booking_date")))
    return gap_filled.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(week_window).cast(MONEY_TOTAL),
            "revenue_month_to_date": F.sum("revenue")
            .over(month_window)
            .cast(MONEY_TOTAL),
            "revenue_week_before": lag("revenue", 7).over(city_window),
        }
    )


def creator_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank office staff each month by revenue from the uncancelled bookings they created."""
    tables = open_tables(spark, source)
    uncancelled_revenue = when(~rules.is_cancelled(), col("total_paid_amount"))
    rank_window = Window.partitionBy("created_month").orderBy(desc("revenue"))
    monthly_totals = (
        all_bookings(tables)
        .filter(
            (lower("booking_by") == "admin")
            & all_not_null("booking_by_id", "created_at")
        )
        .groupBy(month_start(col("created_at")).alias("created_month"), "booking_by_id")
        .agg(
            _bookings(),
            count_if(rules.is_cancelled()).alias("cancelled"),
            money_total(uncancelled_revenue).alias("revenue"),
        )
    )
    return links.with_creator(monthly_totals, tables).select(
        "created_month",
        "booking_by_id",
        "created_by_name",
        "bookings",
        "cancelled",
        "revenue",
        rank().over(rank_window).alias("revenue_rank"),
    )


def promocode_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute discount cost, revenue and customer acquisition per promo code.

    A customer counts as `acquired` by the code on their first booking, and as `returned` if they
    have more than one booking.
    """
    tables = open_tables(spark, source)
    bookings = unique_bookings(tables).withColumn("code", rules.promo_code())
    usage = (
        bookings.filter(col("code").isNotNull())
        .groupBy("code")
        .agg(
            _bookings(),
            _distinct_customers(),
            _total_promocode_discount(),
            _total_revenue(),
        )
    )
    acquisitions = (
        bookings.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(min_by("code", rules.creation_order()).alias("code"), _bookings())
        .groupBy("code")
        .agg(
            count("*").alias("acquired"),
            count_if(col("bookings") > 1).alias("returned"),
        )
    )
    return (
        usage.join(acquisitions, "code", "left")
        .fillna(0, ["acquired", "returned"])
        .transform(links.with_promo_category, tables, "code")
        .transform(links.with_category_name, tables)
        .select("code", "category_name", *usage.columns[1:], "acquired", "returned")
    )


def _bookings() -> Column:
    return count("*").alias("bookings")


def _distinct_customers() -> Column:
    return count_distinct("customer_id").alias("customers")


def _total_promocode_discount() -> Column:
    return money_total("promocode_discount_amount").alias("promocode_discount")


def _total_revenue() -> Column:
    return money_total("total_paid_amount").alias("revenue")
