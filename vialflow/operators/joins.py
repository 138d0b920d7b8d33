"""Join and union helpers.

No broadcast hints are used. Spark broadcasts a side whose measured size is below its threshold and
shuffles it otherwise. The joins are written so that adaptive query execution (AQE) can then split
a skewed partition across multiple tasks.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from vialflow.operators.bloom import BloomFilter, build_bloom_filter


def lookup_join(
    rows: DataFrame,
    foreign_key: Column | str,
    dimension_df: DataFrame,
    columns: Mapping[str, Column | str],
    key: str = "id",
) -> DataFrame:
    """Left-join `columns` from the dimension row whose unique `key` equals `foreign_key`."""
    lookup_df = dimension_df.select(
        col(key).alias("_key"),
        *[as_column(value).alias(name) for name, value in columns.items()],
    )
    return rows.join(lookup_df, as_column(foreign_key) == col("_key"), "left").drop(
        "_key"
    )


def join_back(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's aggregates using null-safe key equality.

    Spark can only split a skewed join when both sides come directly from a shuffle. Plain equality
    would reuse the aggregate's partitioning and prevent that; null-safe equality does not.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_key_range(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose key is between the minimum and maximum key in `keys_df`.

    Both bounds are pushed down to the scan, so most of a table sorted by key can be skipped.
    """
    min_key = keys_df.agg(F.min(key)).scalar()
    max_key = keys_df.agg(F.max(key)).scalar()
    return rows.filter(col(key).between(min_key, max_key))


def range_pruned_semi_join(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Semi-join to `keys_df`, scanning only the rows within its key range."""
    return filter_by_key_range(rows, key, keys_df).join(keys_df, key, "left_semi")


def bloom_semi_join(
    rows: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Approximate a semi join to `keys_df` without shuffling `rows`; false positives may remain.

    Rows are tested against a bounded-size Bloom filter of the keys. `keys_df` is read twice, so it
    should be materialized. The key columns must have the same types on both sides.
    """
    return _build_key_filter(keys_df, keys).passed(rows, xxhash64(*keys))


def bloom_anti_join(
    rows: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` drops, also without a shuffle."""
    return _build_key_filter(keys_df, keys).stopped(rows, xxhash64(*keys))


def _build_key_filter(keys_df: DataFrame, keys: Sequence[str]) -> BloomFilter:
    return build_bloom_filter(keys_df, xxhash64(*keys), keys_df.count())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
