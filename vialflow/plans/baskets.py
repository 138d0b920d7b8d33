"""Market basket analysis of tests. A basket is the set of catalogue entries in one booking."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from vialflow.operators.cooccurrence import count_cooccurrences
from vialflow.operators.itemsets import find_frequent_itemsets
from vialflow.operators.joins import lookup_join
from vialflow.plans import links
from vialflow.plans.bookings import all_bookings
from vialflow.sources.tables import Source, Tables, open_tables
from vialflow.storage import materialize


def pair_affinity(
    spark: SparkSession, source: Source, min_bookings: int = 3
) -> DataFrame:
    """Compute confidence and lift for pairs of catalogue entries that are booked together."""
    counts = materialize(
        count_cooccurrences(_build_baskets(open_tables(spark, source)), "masters"),
        "pairs",
    )
    item_counts = counts.filter("a = b")
    total_baskets = counts.filter("a IS NULL").select("baskets").scalar()
    pairs = counts.filter("a < b").filter(col("baskets") >= min_bookings)
    for side in "ab":
        pairs = lookup_join(
            pairs, side, item_counts, {f"with_{side}": "baskets"}, key="a"
        )
    confidence_ab = col("baskets") / col("with_a")
    return pairs.select(
        col("a").alias("master_a"),
        col("b").alias("master_b"),
        col("baskets").alias("bookings"),
        confidence_ab.alias("confidence_ab"),
        (col("baskets") / col("with_b")).alias("confidence_ba"),
        (confidence_ab * total_baskets / col("with_b")).alias("lift"),
    )


def frequent_test_bundles(
    spark: SparkSession,
    source: Source,
    min_bookings: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all itemsets of two or more catalogue entries that meet both support thresholds."""
    baskets = materialize(_build_baskets(open_tables(spark, source)), "baskets")
    total_baskets = baskets.count()
    min_count = max(min_bookings, math.ceil(total_baskets * min_support))
    return find_frequent_itemsets(baskets, "masters", min_count).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("bundle"),
        size("itemset").alias("bundle_size"),
        col("baskets").alias("bookings"),
        (col("baskets") / total_baskets).alias("support"),
    )


def _build_baskets(tables: Tables) -> DataFrame:
    return links.with_masters(all_bookings(tables), tables).select("id", "masters")
