"""Detect heavy hitters in an integer column with a sketch, without an extra pass over the data.

The sketch (Misra and Gries, 1982) is fixed-size and mergeable across tasks, so `observe` can collect
it during a write with no additional job or shuffle. It reports every value that accounts for at
least `MIN_DETECTABLE_SHARE` of the rows, and overestimates a count by less than half that share.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, expr, lit

MIN_DETECTABLE_SHARE = Fraction(1, 500)

# With `observe`, each task sends the driver up to 48 kB per sketch. At this task count, three
# sketches stay within the default `spark.driver.maxResultSize`.
MAX_OBSERVED_TASKS = 4096

# Spark allocates 4,096 slots for this many items, bounding the error at 3.5 / 4,096 of the rows.
_MAX_TRACKED_ITEMS = 3000
_MAX_REPORTED_ITEMS = 1024


def heavy_hitters(value: Column) -> Column:
    """Aggregate the most frequent values, including null, as `item` and estimated `count`."""
    return call_function(
        "approx_top_k",
        value.cast("bigint"),
        lit(_MAX_REPORTED_ITEMS),
        lit(_MAX_TRACKED_ITEMS),
    )


@dataclass(frozen=True)
class HotValues:
    """Key values that are too frequent for a single task, with the salt count each one needs.

    The sketch bounds their number, so they are inlined in the plan as literals, avoiding a join.
    """

    pieces: Mapping[int | None, int]

    @classmethod
    def above(cls, limit: int, value_counts: Iterable[tuple[int | None, int]]) -> Self:
        """Build from the `heavy_hitters` results that have more than `limit` rows."""
        return cls(
            {
                value: ceil(count / limit)
                for value, count in value_counts
                if count > limit
            }
        )

    def mark(self, df: DataFrame, key: str) -> DataFrame:
        """Add `_pieces`, the salt count for each row's `key`, or null if the key is not hot."""
        salt_counts = {
            int(value): num_salts
            for value, num_salts in self.pieces.items()
            if value is not None
        }
        cases = [f"WHEN `{key}` IS NULL THEN {self.pieces.get(None, 'NULL')}"]
        if salt_counts:
            # Check IN first: a set lookup is hashed, whereas a map lookup is a linear scan.
            values = ", ".join(f"{value}L" for value in salt_counts)
            entries = ", ".join(
                f"{value}L, {num_salts}" for value, num_salts in salt_counts.items()
            )
            cases.append(f"WHEN `{key}` IN ({values}) THEN map({entries})[`{key}`]")
        return df.withColumn("_pieces", expr(f"bigint(CASE {' '.join(cases)} END)"))
