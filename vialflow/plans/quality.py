"""Data quality checks for rows that cause missing, incorrect or duplicate data in the report."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    when,
)

from vialflow.functions import rules
from vialflow.functions.clock import slot_number
from vialflow.functions.nulls import all_not_null
from vialflow.functions.numbers import (
    MONEY_TOTAL,
    from_cents,
    money_total,
    or_zero,
    to_cents,
)
from vialflow.functions.text import differing_fields, full_name
from vialflow.operators.joins import (
    join_back,
    lookup_join,
    range_pruned_semi_join,
    filter_by_key_range,
)
from vialflow.operators.ranks import cumulative_counts, quantile
from vialflow.operators.sampling import stratified_sample
from vialflow.operators.skew import with_group_aggregates
from vialflow.plans.bookings import (
    BOOKING_KEY,
    HISTORY,
    LIVE,
    PATIENT_KEY,
    all_bookings,
    all_test_rows,
    unique_bookings,
)
from vialflow.sources.schemas import BOOKING_SCHEMA, MONEY_TYPE
from vialflow.sources.tables import Source, open_tables
from vialflow.storage import materialize


def history_live_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find bookings that are both live and archived, and compare their columns and tests."""
    tables = open_tables(spark, source)
    live_df = tables["bookings"].select("id", struct(*BOOKING_SCHEMA).alias(LIVE))
    history_df = tables["history_bookings"].select(
        "id", struct(*BOOKING_SCHEMA).alias(HISTORY)
    )
    # Few ids are in both tables, so find them first to avoid shuffling the other rows below.
    overlap_ids_df = materialize(
        range_pruned_semi_join(history_df, "id", live_df).select("id"), "overlap"
    )
    in_live = col("in_live")
    in_history = col("in_history")
    count_conditions = {
        "tests_in_both": in_live & in_history,
        "tests_live_only": ~in_history,
        "tests_history_only": ~in_live,
    }
    test_counts_df = (
        filter_by_key_range(all_test_rows(tables), "id", overlap_ids_df)
        .filter(col("test_id").isNotNull())
        .groupBy("id", "test_id")
        .agg(
            *[
                F.max(col("source") == side).alias(f"in_{side}")
                for side in (LIVE, HISTORY)
            ]
        )
        .join(overlap_ids_df, "id", "left_semi")
        .groupBy("id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    return (
        range_pruned_semi_join(live_df, "id", overlap_ids_df)
        .join(range_pruned_semi_join(history_df, "id", overlap_ids_df), "id")
        .join(test_counts_df, "id", "left")
        .select(
            "id",
            differing_fields(col(LIVE), col(HISTORY), BOOKING_SCHEMA).alias(
                "differing_columns"
            ),
            *[or_zero(name).alias(name) for name in count_conditions],
            col(LIVE)["total_paid_amount"].alias("live_paid"),
            col(HISTORY)["total_paid_amount"].alias("history_paid"),
        )
    )


def promocode_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find promo codes with missing, invalid or duplicate definitions, along with their usage."""
    tables = open_tables(spark, source)
    code = rules.promo_code().alias("code")
    definitions_df = (
        tables["promocodes"]
        .groupBy(code)
        .agg(
            count("*").alias("definitions"),
            count_distinct("promocode_category").alias("categories"),
            F.min("promocode_category").alias("category_id"),
        )
    )
    usage_df = (
        all_bookings(tables)
        .groupBy(code)
        .agg(
            count("*").alias("bookings"),
            money_total("total_paid_amount").alias("revenue"),
        )
    )
    codes_df = (
        definitions_df.join(usage_df, "code", "full")
        .filter(col("code").isNotNull())
        .fillna(0, ["definitions", "categories", "bookings", "revenue"])
    )
    finding = (
        when(col("definitions") == 0, "unknown")
        .when(col("categories") > 1, "ambiguous")
        .when(col("categories") == 0, "uncategorised")
        .when(col("known_category").isNull(), "lost_category")
        .when(col("definitions") > 1, "repeated")
    )
    categories_df = tables.lookup("promocode_categories")
    return (
        lookup_join(codes_df, "category_id", categories_df, {"known_category": "id"})
        .select("code", finding.alias("finding"), *codes_df.columns[1:])
        .filter(col("finding").isNotNull())
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find bookings whose stored revenue differs from the list price minus the three discounts."""
    expected_paid = (
        rules.lab_mrp() - or_zero("promocode_discount_amount") - or_zero("redeem_coin")
    )
    difference = col("total_paid_amount") - expected_paid
    finding = (
        when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("unknown")
    )
    return (
        all_bookings(open_tables(spark, source))
        .filter(~difference.eqNullSafe(0))
        .select(
            *BOOKING_KEY,
            "lab_id",
            rules.lab_mrp().alias("lab_mrp"),
            expected_paid.cast(MONEY_TOTAL).alias("expected_paid"),
            "total_paid_amount",
            difference.cast(MONEY_TOTAL).alias("difference"),
            finding.alias("finding"),
        )
    )


def duplicate_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate bookings for a patient, date and slot, with the earliest one as `kept_id`."""
    dedup_key = [*PATIENT_KEY, "booking_date", "slot_no"]
    bookings_df = (
        unique_bookings(open_tables(spark, source))
        .filter(all_not_null(*PATIENT_KEY, "booking_date") & (col("booking_time") >= 0))
        .filter(~rules.is_cancelled())
        .withColumn("slot_no", slot_number(col("booking_time")))
    )
    kept_id = F.min(rules.creation_order())["id"].alias("kept_id")
    group_size = count("*").alias("group_size")
    duplicates_df = with_group_aggregates(
        bookings_df,
        dedup_key,
        kept_id,
        group_size,
        spread_by="id",
        having="group_size > 1",
    )
    return duplicates_df.filter(col("id") != col("kept_id")).select(
        "id", "kept_id", "group_size", "booking_date", "total_paid_amount"
    )


def shared_family_members(spark: SparkSession, source: Source) -> DataFrame:
    """Find family members booked from multiple accounts, and the account that books them most.

    For bookings from the other accounts, the report shows the patient with an unrelated
    customer's mobile number.
    """
    tables = open_tables(spark, source)
    most_bookings_first = struct(-col("rows"), "customer_id")
    shared_members_df = (
        unique_bookings(tables)
        .filter(
            all_not_null("customer_id")
            & (col("family_member_id") != rules.ACCOUNT_HOLDER)
        )
        .groupBy(*PATIENT_KEY)
        .agg(count("*").alias("rows"))
        .groupBy("family_member_id")
        .agg(
            count("*").alias("accounts"),
            F.sum("rows").alias("bookings"),
            min_by("customer_id", most_bookings_first).alias("main_customer_id"),
            (F.sum("rows") - F.max("rows")).alias("foreign_bookings"),
        )
        .filter(col("accounts") > 1)
    )
    relatives_df = tables["customer_family_members"]
    return lookup_join(
        shared_members_df,
        "family_member_id",
        relatives_df,
        {"member_name": full_name()},
    ).select("family_member_id", "member_name", *shared_members_df.columns[1:])


def amount_outliers(spark: SparkSession, source: Source, spreads: int = 3) -> DataFrame:
    """Find bookings with revenue more than `spreads` IQRs below their lab's Q1 or above its Q3.

    The quartiles are exact, even for a lab that has a large share of all bookings.
    """
    paid_amount = col("total_paid_amount")
    bookings_df = (
        all_bookings(open_tables(spark, source))
        .filter(all_not_null("lab_id", "total_paid_amount"))
        .select(*BOOKING_KEY, "lab_id", paid_amount)
    )
    ranks = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles_df = (
        cumulative_counts(
            bookings_df.withColumn("cents", to_cents(paid_amount)), ["lab_id"], "cents"
        )
        .groupBy("lab_id")
        .agg(
            *[
                from_cents(quantile("cents", rank)).cast(MONEY_TYPE).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )
    margin = spreads * (col("q3") - col("q1"))
    bounds_df = quartiles_df.withColumns(
        {"low": col("q1") - margin, "high": col("q3") + margin}
    )
    # Materialize the bounds so Spark knows they are small enough to broadcast, which avoids
    # shuffling the bookings.
    return (
        join_back(bookings_df, materialize(bounds_df, "fences"), ["lab_id"])
        .filter(~paid_amount.between(col("low"), col("high")))
        .withColumn("side", when(paid_amount > col("high"), "high").otherwise("low"))
        .drop("low", "high")
    )


def draw_audit_sample(
    spark: SparkSession, source: Source, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of completed bookings for QA calls, stratified by lab.

    `weight` is the number of the lab's bookings that each sampled booking represents.
    """
    completed_df = unique_bookings(open_tables(spark, source)).filter(
        rules.is_completed()
    )
    return stratified_sample(completed_df, ["lab_id"], "id", one_in, seed).select(
        "id",
        "lab_id",
        "booking_date",
        col("group_rows").alias("lab_bookings"),
        (col("group_rows") / col("drawn")).alias("weight"),
    )
