"""Approximate aggregations using fixed-size sketches that are built per task and then merged.

Only sketches are shuffled, so a skewed key adds no more shuffle data than any other key.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from vialflow.functions.clock import month_start
from vialflow.functions.nulls import all_not_null
from vialflow.functions.numbers import from_cents, to_cents
from vialflow.plans.bookings import PATIENT_KEY, all_bookings, all_test_rows
from vialflow.sinks.dataset import read_table
from vialflow.sources.schemas import MONEY_TYPE
from vialflow.sources.tables import Source, open_tables

# 2^13 registers or samples per distinct-count sketch, for a standard error of about 1.1%.
_SKETCH_BITS = 13

# KLL quantile sketch size, for a normalized rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192

# For low-cardinality groupings, sketches are pre-merged in this many buckets before the final
# merge, so that no single task has to merge one sketch per input file.
_NUM_MERGE_BUCKETS = 256

# Number of tiles along each dimension of the lab-pair matrix.
_LAB_TILES = 8


def build_patient_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """Build a HyperLogLog patient `sketch` and an exact `bookings` count per city and month."""
    return (
        all_bookings(open_tables(spark, source))
        .filter(all_not_null(*PATIENT_KEY, "city_id", "booking_date"))
        .groupBy("city_id", month_start(col("booking_date")).alias("booking_month"))
        .agg(
            hll_sketch_agg(xxhash64(*PATIENT_KEY), _SKETCH_BITS).alias("sketch"),
            count("*").alias("bookings"),
        )
    )


def estimate_patient_reach(spark: SparkSession, sketches: str) -> DataFrame:
    """Estimate distinct patients per city and month, per city, per month and overall.

    Reads only the output of `build_patient_sketches` published at the path `sketches`. A null city
    or month marks the total across all cities or all months.
    """
    sketches_df = read_table(spark, sketches)
    return sketches_df.cube("city_id", "booking_month").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        F.sum("bookings").alias("bookings"),
    )


def approx_rolling_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return trailing 30-day bookings and estimated distinct customers per lab and booking date."""
    window = (
        Window.partitionBy("lab_id")
        .orderBy(unix_date("booking_date"))
        .rangeBetween(-29, 0)
    )
    return (
        all_bookings(open_tables(spark, source))
        .filter(all_not_null("lab_id", "customer_id", "booking_date"))
        .groupBy("lab_id", "booking_date")
        .agg(
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
            count("*").alias("bookings"),
        )
        .select(
            "lab_id",
            "booking_date",
            F.sum("bookings").over(window).alias("bookings_30d"),
            hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
                "customers_30d"
            ),
        )
    )


def approx_revenue_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of booking revenue, per city and overall."""
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    cents = to_cents(col("total_paid_amount"))
    sketches_df = (
        all_bookings(open_tables(spark, source))
        .filter(col("total_paid_amount").isNotNull())
        .groupBy("city_id", _merge_bucket())
        .agg(kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .rollup("city_id")
        .agg(
            when(grouping("city_id") == 1, "all").otherwise("city").alias("scope"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantile_cols = [
        from_cents(kll_sketch_get_quantile_bigint("sketch", lit(rank)))
        .cast(MONEY_TYPE)
        .alias(name)
        for name, rank in ranks.items()
    ]
    booking_count = kll_sketch_get_n_bigint("sketch").alias("bookings")
    return sketches_df.select("scope", "city_id", booking_count, *quantile_cols)


def approx_heavy_tests(
    spark: SparkSession, source: Source, share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find the heavy hitters: lab tests that account for at least `share` of all test rows.

    False positives are possible, but never below half of `share`. With m counters, the error of
    the frequent-items sketch is at most 3.5/m of the row count. The sketch is sized to keep that
    below a quarter of `share`, and the cutoff is three quarters of `share`.
    """
    top_k = int(2 / share)
    num_counters = int(16 / share)
    sketch = expr(f"approx_top_k_accumulate(test_id, {num_counters})")
    top_tests = expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        all_test_rows(open_tables(spark, source))
        .filter(col("test_id").isNotNull())
        .groupBy(_merge_bucket())
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Unlike a global aggregation, grouping by a constant returns no row for empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .select(inline(top_tests).alias("test_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * float(share * 3 / 4))
    )


def approx_lab_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the size of the customer union and intersection for every pair of labs.

    Avoids a customer-level self-join by aggregating each lab into one theta sketch. The sketches
    are joined by tile, so the pairs are spread over many tasks and no task receives all sketches.
    """
    lab_sketches_df = (
        all_bookings(open_tables(spark, source))
        .filter(all_not_null("lab_id", "customer_id"))
        .groupBy("lab_id", _merge_bucket())
        .agg(theta_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
        .groupBy("lab_id")
        .agg(theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"))
        .withColumn("own", pmod(xxhash64("lab_id"), lit(_LAB_TILES)))
        .withColumn("other", explode(lit(list(range(_LAB_TILES)))))
    )

    def build_join_side(side: str, tile_row: str, tile_column: str) -> DataFrame:
        tile = col(tile_row) * _LAB_TILES + col(tile_column)
        tiled_df = lab_sketches_df.select(tile, "lab_id", "sketch").toDF(
            "tile", f"lab_{side}", side
        )
        return tiled_df.repartition(2 * _LAB_TILES, "tile").hint("merge")

    def estimate_cardinality(sketch: Column) -> Column:
        return theta_sketch_estimate(sketch).cast("bigint")

    union_size = estimate_cardinality(theta_union("a", "b", _SKETCH_BITS))
    return (
        build_join_side("a", "own", "other")
        .join(build_join_side("b", "other", "own"), "tile")
        .filter("lab_a < lab_b")
        .select(
            "lab_a",
            "lab_b",
            union_size.alias("either_customers"),
            least(estimate_cardinality(theta_intersection("a", "b")), union_size).alias(
                "shared_customers"
            ),
        )
    )


def _merge_bucket() -> Column:
    return pmod(spark_partition_id(), lit(_NUM_MERGE_BUCKETS)).alias("lot")
