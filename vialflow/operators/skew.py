"""Skew detection and salted joins for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from vialflow.functions.numbers import truncating_div
from vialflow.operators.heavy_hitters import HotValues
from vialflow.operators.joins import as_column, join_back
from vialflow.storage import materialize

# Groups with more rows than this session setting are treated as skewed and split.
GROUP_ROWS_SETTING = "spark.vialflow.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Target number of rows per task for joins sized by `estimate_num_partitions`.
TASK_ROWS_SETTING = "spark.vialflow.maxTaskRows"
DEFAULT_TASK_ROWS = 100_000

_NUM_SALTS = 1024
_BUCKETS_PER_TASK = 16

# Keys to salt: exact results from `find_skewed_keys`, or sketch estimates for a single key column.
SkewedKeys = DataFrame | HotValues


def get_group_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int | None:
    """Return the partition count needed to sort in memory, or None if Spark's default suffices.

    AQE coalesces partitions down to one per core, but never exceeds the session's shuffle partition
    count. Without an explicit count, tasks grow with the input until they spill all they read.
    """
    required_partitions = ceil(
        num_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        required_partitions
        if required_partitions
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_if_needed(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions, if given, for the next join or aggregation."""
    return df.repartition(tasks, *keys) if tasks else df


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], counted_in: str | None = None
) -> DataFrame:
    """Return the keys of groups above the session's row limit, with their salt count in `_pieces`.

    The result is materialized, so Spark knows its size and broadcasts it only when it is small. If
    `df` is pre-aggregated, `counted_in` names the column that holds the row counts.
    """
    group_size = F.sum(counted_in) if counted_in else count("*")
    num_salts = truncating_div(group_size - 1, get_group_row_limit(df.sparkSession)) + 1
    salt_counts_df = df.groupBy(*keys).agg(num_salts.alias("_pieces"))
    return materialize(salt_counts_df.filter(col("_pieces") > 1), "large-groups")


def deduplicate_large_groups(
    df: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Deduplicate skewed groups ahead of a shuffle by `keys` into `tasks` partitions.

    Rows are counted per hash bucket, which shuffles very little data. Only buckets above the
    session's row limit are deduplicated; all other rows pass through, including duplicates.
    """
    bucket = pmod(xxhash64(*keys), lit(tasks * _BUCKETS_PER_TASK))
    bucketed_df = df.withColumn("_bucket", bucket)
    skewed_buckets_df = find_skewed_keys(bucketed_df, ["_bucket"])
    deduplicated_df = bucketed_df.join(
        skewed_buckets_df, "_bucket", "left_semi"
    ).distinct()
    return (
        bucketed_df.join(skewed_buckets_df, "_bucket", "left_anti")
        .unionByName(deduplicated_df)
        .drop("_bucket")
    )


def salted_join(
    many_df: DataFrame,
    one_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str],
    large: SkewedKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `many_df`, whose keys may be skewed or null, to `one_df`, with about one row per key.

    Rows with a skewed key are salted by a hash of `spread_by`, and the matching row in `one_df` is
    replicated for each salt. Pass `large` if the skewed keys of `many_df` are already known.
    """
    large = find_skewed_keys(many_df, keys) if large is None else large
    salted_df = _with_salt(many_df, large, keys, spread_by)
    replicated_df = _copied(one_df, large, keys)
    join_keys = [*keys, "_salt"]
    return (
        repartition_if_needed(salted_df, join_keys, tasks)
        .join(replicated_df.drop("_pieces"), join_keys, how)
        .drop("_salt")
    )


def salted_fan_out(
    one_df: DataFrame, many_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `one_df`, whose keys are unique, to `many_df`, whose keys may be heavily skewed.

    `many_df` is salted by row position so that identical rows are spread too. It must therefore
    come directly from a file scan.
    """
    skewed_keys = find_skewed_keys(many_df, keys)
    # Positions assigned before any shuffle are stable across task retries.
    numbered_df = many_df.withColumn("_position", monotonically_increasing_id())
    return (
        _copied(one_df, skewed_keys, keys)
        .join(
            _with_salt(numbered_df, skewed_keys, keys, ["_position"]),
            [*keys, "_salt"],
            "left",
        )
        .filter("_position IS NOT NULL OR _pieces IS NULL")
        .drop("_salt", "_pieces", "_position")
    )


def salted_lookup_join(
    df: DataFrame,
    foreign_key: Column | str,
    dimension_df: DataFrame,
    columns: Mapping[str, Column | str],
    key: str = "id",
    *,
    spread_by: Sequence[Column | str],
    large: SkewedKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Salted `lookup_join` for a dimension of any size and a skewed or often null foreign key.

    Pass `large` if the skewed values are already known from `find_skewed_foreign_keys`.
    """
    lookup_df = dimension_df.select(
        col(key).alias("_link"),
        *[as_column(value).alias(name) for name, value in columns.items()],
    )
    keyed_df = df.withColumn("_link", as_column(foreign_key))
    return salted_join(
        keyed_df,
        lookup_df,
        ["_link"],
        "left",
        spread_by=spread_by,
        large=large,
        tasks=tasks,
    ).drop("_link")


def find_skewed_foreign_keys(
    df: DataFrame, foreign_keys: Mapping[str, Column | str]
) -> dict[str, DataFrame]:
    """Find the skewed values of several foreign keys of the same type in a single pass."""
    values = posexplode(array(*map(as_column, foreign_keys.values()))).alias(
        "_nth", "_link"
    )
    skewed_keys = find_skewed_keys(df.select(values), ["_nth", "_link"])
    return {
        name: skewed_keys.filter(col("_nth") == index).drop("_nth")
        for index, name in enumerate(foreign_keys)
    }


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: str,
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    A window would process an entire group in one task. Instead, every row is salted, each group's
    result is replicated only for the salts present in it, and the two are joined on key and salt.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    aggregated_df = (
        salted_df.groupBy(*keys)
        .agg(*aggregates, collect_set("_salt").alias("_salt"))
        .filter(having)
        .withColumn("_salt", explode("_salt"))
    )
    return join_back(salted_df, aggregated_df, [*keys, "_salt"]).drop("_salt")


def _with_salt(
    many_df: DataFrame,
    large: SkewedKeys,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
) -> DataFrame:
    salt = pmod(xxhash64(*spread_by), coalesce("_pieces", lit(1)))
    return (
        _with_salt_counts(many_df, large, keys)
        .withColumn("_salt", salt)
        .drop("_pieces")
    )


def _copied(one_df: DataFrame, large: SkewedKeys, keys: Sequence[str]) -> DataFrame:
    salts = sequence(lit(0), coalesce("_pieces", lit(1)) - 1)
    return _with_salt_counts(one_df, large, keys).withColumn("_salt", explode(salts))


def _with_salt_counts(
    df: DataFrame, large: SkewedKeys, keys: Sequence[str]
) -> DataFrame:
    if isinstance(large, HotValues):
        return large.mark(df, *keys)
    return join_back(df, large, keys, "left")
