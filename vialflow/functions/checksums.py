"""Checksums for detecting changes without storing or comparing the rows themselves."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rows_checksum(columns: Iterable[str]) -> Column:
    """Aggregate rows into an order-independent checksum: row count and sum of 64-bit hashes."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to the next column.
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return expr(
        f"count(*) || ':' || nvl(sum(CAST(xxhash64({hash_args}) AS decimal(38, 0))), 0)"
    )
