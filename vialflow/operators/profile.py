"""Exact column profiling in a single pass over a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, trim, when

from vialflow.functions.numbers import sum_if


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of statistics per non-empty `by` group and non-grouping column.

    Each row has `column_name`, `total_rows`, `null_cells` and exact `distinct_values`. String
    columns also report `empty_cells` (empty or only spaces) and `max_chars` (the maximum length).

    Counts are pre-aggregated by value before the shuffle, so low-cardinality columns are cheap and
    high-cardinality columns are distributed across all tasks.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in by}
    string_df = df.select(*by, *[col(name).cast("string") for name in dtypes])
    value_counts_df = (
        string_df.unpivot(list(by), list(dtypes), "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .agg(count("*").alias("cells"))
    )
    is_string = col("column_name").isin(
        [name for name, dtype in dtypes.items() if dtype == "string"]
    )
    return value_counts_df.groupBy(*by, "column_name").agg(
        F.sum("cells").alias("total_rows"),
        sum_if(col("value").isNull(), "cells").alias("null_cells"),
        sum_if(is_string & (trim("value") == ""), "cells").alias("empty_cells"),
        count("value").alias("distinct_values"),
        F.max(when(is_string, length("value"))).alias("max_chars"),
    )
