"""Frequent itemset mining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    xxhash64,
)

from vialflow.operators.cooccurrence import count_cooccurrences
from vialflow.operators.joins import union_all
from vialflow.operators.skew import salted_join
from vialflow.storage import Scratch, materialize


def find_frequent_itemsets(
    baskets_df: DataFrame, items_col: str, min_baskets: int
) -> DataFrame:
    """Return each sorted `itemset` of two or more items found in at least `min_baskets` `baskets`.

    `items_col` is a sorted array of distinct 64-bit integers. Skewed prefixes are salted by a hash
    of all input columns, so include a basket id to spread them evenly across tasks.

    Itemsets grow by one item per iteration. Each basket is projected onto every frequent `prefix`
    it contains, with a `tail` of the later items that are frequent together with that prefix, so
    little data remains after one or two iterations. All counting uses aggregations, whereas MLlib's
    FP-growth would hold all baskets that share an item in a single task's memory.
    """
    is_frequent = col("baskets") >= min_baskets
    pairs_df = (
        count_cooccurrences(baskets_df, items_col).filter("a < b").filter(is_frequent)
    )
    pairs_df = pairs_df.select(
        array("a").alias("prefix"), col("b").alias("item"), "baskets"
    )
    levels = [materialize(pairs_df, "itemsets")]
    projected_df = baskets_df.select(
        xxhash64("*").alias("basket"),
        array().alias("prefix"),
        col(items_col).alias("tail"),
    )
    with Scratch(baskets_df.sparkSession, "tails") as scratch:
        while not levels[-1].isEmpty():
            extensions_df = (
                levels[-1]
                .groupBy("prefix")
                .agg(collect_list("item").alias("followers"))
            )
            extensions_df = extensions_df.filter("size(followers) > 1")
            extended_df = _extend_prefixes(projected_df, keep=2)
            projected_df = scratch.materialize(
                salted_join(
                    extended_df, extensions_df, ["prefix"], spread_by=["basket"]
                )
                .select(
                    "basket",
                    "prefix",
                    array_intersect("tail", "followers").alias("tail"),
                )
                .filter("size(tail) > 1")
            )
            candidates_df = _extend_prefixes(projected_df, keep=1).select(
                "prefix", explode("tail").alias("item")
            )
            counts_df = candidates_df.groupBy("prefix", "item").agg(
                count("*").alias("baskets")
            )
            levels.append(materialize(counts_df.filter(is_frequent), "itemsets"))
    itemset = array_append("prefix", col("item")).alias("itemset")
    return union_all(levels).select(itemset, "baskets")


def _extend_prefixes(df: DataFrame, keep: int) -> DataFrame:
    """Emit a row per tail item with at least `keep` items after it, moving it to the prefix."""
    eligible_items = F.slice("tail", 1, greatest(size("tail") - keep, lit(0)))
    return df.select("*", posexplode(eligible_items).alias("place", "moved")).select(
        "basket",
        concat("prefix", array("moved")).alias("prefix"),
        F.slice("tail", col("place") + 2, size("tail")).alias("tail"),
    )
