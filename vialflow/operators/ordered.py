"""Skew-tolerant window functions for groups that may be too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from vialflow.functions.numbers import or_zero, truncating_div
from vialflow.operators.joins import join_back
from vialflow.operators.skew import get_group_row_limit, find_skewed_keys
from vialflow.storage import materialize

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a fixed order within each group. Created by `build_ordered_groups`.

    A standard window sorts an entire group in one task, which only suits small groups. Skewed
    groups are split into consecutive blocks. The window runs within each block, and a summary table
    with one row per block carries values across block boundaries, so the results match a standard
    window. If no group is skewed, there are no blocks and the query plan is the same as well.
    """

    _small: DataFrame
    _blocks: DataFrame | None
    _keys: Sequence[str]
    _order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        if self._blocks is None:
            return self._small
        return self._small.unionByName(self._blocks.drop(_BLOCK_COLUMN))

    def then(self, step: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transform that filters rows or adds columns, preserving grouping and order."""
        blocks_df = None if self._blocks is None else step(self._blocks)
        return replace(self, _small=step(self._small), _blocks=blocks_df)

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the nearest non-null `value` from the preceding rows in the group."""
        return self._with_nearest(name, value, "lag", max_by)

    def with_next(self, name: str, value: Column) -> Self:
        """Add the nearest non-null `value` from the following rows in the group."""
        return self._with_nearest(name, value, "lead", min_by)

    def with_running_count(self, name: str, condition: Column | None = None) -> Self:
        """Add a running row count per group, counting only rows that meet `condition` if given."""
        count = F.count("*") if condition is None else count_if(condition)
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )

        def add_count(df: DataFrame, window: WindowSpec) -> DataFrame:
            running_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return df.withColumn(name, count.over(running_window))

        corrections = {name: col(name) + or_zero("_carry")}
        return self._with_window(
            add_count, count, F.sum("_carry").over(preceding_blocks), corrections
        )

    def _with_nearest(
        self,
        name: str,
        value: Column,
        offset_fn: str,
        boundary_agg: Callable[[Column, Column], Column],
    ) -> Self:
        def nearest_non_null(column: str, window: WindowSpec) -> Column:
            return expr(f"{offset_fn}(`{column}`) IGNORE NULLS").over(window)

        def add_nearest(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn(name, value).withColumn(
                name, nearest_non_null(name, window)
            )

        boundary_value = boundary_agg(
            value, when(value.isNotNull(), struct(*self._order))
        )
        carry = nearest_non_null("_carry", self._across_blocks())
        return self._with_window(
            add_nearest, boundary_value, carry, {name: coalesce(name, "_carry")}
        )

    def _with_window(
        self,
        apply_window: Callable[[DataFrame, WindowSpec], DataFrame],
        block_agg: Column,
        carry: Column,
        corrections: dict[str, Column],
    ) -> Self:
        """Run `apply_window` on each small group and block, then apply `corrections` to the blocks.

        `corrections` may reference `_carry`, the result of the `carry` window expression over the
        per-block `block_agg` values.
        """
        small_df = apply_window(
            self._small, Window.partitionBy(*self._keys).orderBy(*self._order)
        )
        if self._blocks is None:
            return replace(self, _small=small_df)
        block_keys = [*self._keys, _BLOCK_COLUMN]
        summary_df = self._blocks.groupBy(*block_keys).agg(block_agg.alias("_carry"))
        blocks_df = apply_window(
            self._blocks, Window.partitionBy(*block_keys).orderBy(*self._order)
        )
        blocks_df = join_back(
            blocks_df, summary_df.withColumn("_carry", carry), block_keys
        )
        return replace(
            self,
            _small=small_df,
            _blocks=blocks_df.withColumns(corrections).drop("_carry"),
        )

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_BLOCK_COLUMN)


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    drop_copies: bool = False,
    sized_by: DataFrame | None = None,
) -> OrderedGroups:
    """Group `df` by `keys` and sort each group by the `order_by` columns, ascending.

    `order_by` must be unique within a group, apart from the exact duplicates that `drop_copies`
    removes. Group sizes are computed eagerly and only affect how the work is partitioned. Pass
    `sized_by` to compute them from a superset of the rows that is cheaper to read.
    """
    skewed_keys = find_skewed_keys(df if sized_by is None else sized_by, keys)
    small_df, blocks_df = df, None
    if not skewed_keys.isEmpty():
        small_df, skewed_df = (
            join_back(df, skewed_keys, keys, how) for how in ("left_anti", "left_semi")
        )
        blocks_df = _sort_into_blocks(
            skewed_df.distinct() if drop_copies else skewed_df, [*keys, *order_by]
        )
    if drop_copies:
        # Repartition first so that deduplication and the window share one shuffle.
        small_df = small_df.repartition(*keys).distinct()
    return OrderedGroups(small_df, blocks_df, keys, order_by)


def _sort_into_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    block_id = truncating_div(
        monotonically_increasing_id(), get_group_row_limit(df.sparkSession)
    )
    # Range partition bounds vary between evaluations, so materialize to keep block ids stable.
    return materialize(
        df.orderBy(*order_by).withColumn(_BLOCK_COLUMN, block_id), "blocks"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return each group's row with the lowest `order_by`. Each task shuffles one row per group."""
    return _one_per_group(df, keys, order_by, min_by)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return each group's row with the highest `order_by`. Each task shuffles one row per group."""
    return _one_per_group(df, keys, order_by, max_by)


def _one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_fn(values, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )
