"""Block-partitioned cross join that processes one bounded tile (pair of blocks) at a time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vialflow.workers import Batches, ship_package


@dataclass(frozen=True)
class TileSide:
    """One side of a tiled cross join, hash-partitioned by `keys` into `blocks` blocks."""

    rows: DataFrame
    keys: Sequence[str]
    blocks: int

    def own_block(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self.blocks)).cast("int")

    def every_block(self) -> Column:
        return explode(sequence(lit(0), lit(self.blocks - 1)))


def map_tiles(
    left: TileSide,
    right: TileSide,
    task: Callable[[pa.Table, pa.Table], Batches],
    schema: str,
) -> DataFrame:
    """Apply `task` to every pair of non-empty blocks from `left` and `right`.

    Each row is replicated once per block of the other side rather than once per row, and nothing
    is broadcast or collected.
    """
    ship_package(left.rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        batches = (
            task(left_block, right_block)
            if len(left_block) and len(right_block)
            else []
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in batches], arrow_schema
        )

    tile_keys = ["_left", "_right"]
    left_df = left.rows.withColumns(
        {"_left": left.own_block(), "_right": right.every_block()}
    )
    right_df = right.rows.withColumns(
        {"_left": left.every_block(), "_right": right.own_block()}
    )
    return (
        left_df.groupBy(tile_keys)
        .cogroup(right_df.groupBy(tile_keys))
        .applyInArrow(process_tile, schema)
    )
