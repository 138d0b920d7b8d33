"""Exact ranks and quantiles for groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from vialflow.functions.numbers import or_zero
from vialflow.operators.joins import join_back

# Values that differ only in their lowest 16 bits form a band and are ranked by the same task.
_BAND_BITS = 16


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the cumulative distribution of a non-null integer column within each group.

    Returns one row per group and distinct value, with the value's count (`rows`), the count of rows
    at or below that value (`rows_so_far`) and the group total (`group_rows`).

    Spark's exact percentile holds an entire group in one task's memory. Here, counts are
    pre-aggregated by value before the shuffle, then summed within bands (value ranges) and across
    bands, so a task only processes one band or one row per band.
    """
    counts_df = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("rows"))
        .withColumn("_band", shiftright(value_col, _BAND_BITS))
    )
    bands_df = with_rows_before(
        counts_df.groupBy(*keys, "_band").agg(F.sum("rows").alias("rows")),
        keys,
        "_band",
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    ranked_df = counts_df.withColumn("_in_band", F.sum("rows").over(band_window))
    return join_back(ranked_df, bands_df.drop("rows"), [*keys, "_band"]).select(
        *keys,
        value_col,
        "rows",
        (col("rows_before") + col("_in_band")).alias("rows_so_far"),
        "group_rows",
    )


def with_rows_before(bands_df: DataFrame, keys: Sequence[str], band: str) -> DataFrame:
    """Add the sum of `rows` over preceding bands (`rows_before`) and all bands (`group_rows`)."""
    group_window = Window.partitionBy(*keys)
    preceding_bands = group_window.orderBy(band).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return bands_df.withColumns(
        {
            "rows_before": or_zero(F.sum("rows").over(preceding_bands)),
            "group_rows": F.sum("rows").over(group_window),
        }
    )


def quantile(value_col: str, share: Fraction) -> Column:
    """Aggregate `cumulative_counts` output to the value at 1-based rank ceil(share * n)."""
    reaches_rank = (
        col("rows_so_far") * share.denominator >= col("group_rows") * share.numerator
    )
    return F.min(when(reaches_rank, col(value_col)))
