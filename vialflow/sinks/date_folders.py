"""Date-partitioned tables where each new version rewrites only the changed partitions.

An archive gains a few dates per day and older ones rarely change, so the commit records a checksum
alongside each partition's folder. The next run recomputes the checksums, shuffling one row per task
and date, and reuses every partition whose checksum is unchanged. This makes no assumption about
which dates can change, and readers get partition paths from the commit instead of listing folders.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from vialflow.functions.checksums import rows_checksum
from vialflow.sinks.dataset import DatePartition, Draft, Version

# Spark's placeholder for a null value in a partition path.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_date_partitions(
    draft: Draft, name: str, df: DataFrame, date_col: str, sort_cols: Sequence[str]
) -> None:
    """Write `df` as the part `name`, partitioned by `date_col`, including null dates.

    Each file is sorted by `sort_cols`, and skewed dates are split across tasks. `df` is evaluated
    twice, so it must be deterministic.
    """
    previous_partitions = draft.previous.parts.get(name, {}).get("dates", {})
    path = draft.add(name, df.schema)
    part = draft.parts[name]
    checksums = _compute_partition_checksums(df, date_col)
    unchanged = {
        day: entry
        for day, entry in previous_partitions.items()
        if entry["checksum"] == checksums.get(day)
    }
    changed = {
        day: DatePartition(
            folder=f"{part['folder']}/{date_col}={day}", checksum=checksum
        )
        for day, checksum in checksums.items()
        if day not in unchanged
    }
    if changed:
        changed_df = (
            df.filter(_build_date_filter(date_col, changed)) if unchanged else df
        )
        changed_df = changed_df.hint("rebalance", date_col).sortWithinPartitions(
            date_col, *sort_cols
        )
        changed_df.write.partitionBy(date_col).parquet(path)
    part["dates"] = dict(sorted((unchanged | changed).items()))


def has_date_partitions(version: Version, name: str) -> bool:
    return "dates" in version.parts.get(name, {})


def read_date_partitions(
    reader: DataFrameReader,
    version: Version,
    name: str,
    days: Iterable[str] | None = None,
) -> DataFrame:
    """Read the partitions for the given ISO dates (default: all), without accessing any others."""
    partitions = version.parts[name]["dates"]
    selected_days = (
        partitions if days is None else [day for day in days if day in partitions]
    )
    # Without these options, Spark rejects partitions that are spread across different run folders.
    reader = reader.options(
        basePath=version.root / "data", ignoreInvalidPartitionPaths=True
    )
    return reader.parquet(
        *[version.root / partitions[day]["folder"] for day in selected_days]
    )


def _compute_partition_checksums(df: DataFrame, date_col: str) -> dict[str, str]:
    partition_value = coalesce(col(date_col).cast("string"), lit(NULL_DATE_PARTITION))
    checksums_df = df.groupBy(date_col).agg(
        rows_checksum(df.columns).alias("_checksum")
    )
    return dict(checksums_df.select(partition_value, "_checksum").collect())


def _build_date_filter(date_col: str, days: Collection[str]) -> Column:
    date_literals = ", ".join(
        f"DATE '{day}'" for day in days if day != NULL_DATE_PARTITION
    )
    predicate = (
        expr(f"`{date_col}` IN ({date_literals})") if date_literals else lit(False)
    )
    return predicate | isnull(date_col) if NULL_DATE_PARTITION in days else predicate
