"""Random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, shiftright, xxhash64

from vialflow.functions.numbers import truncating_div
from vialflow.operators.joins import join_back
from vialflow.operators.ranks import with_rows_before
from vialflow.storage import materialize

# The top 12 bits of a row's 64-bit hash determine its band.
_BAND_SHIFT = 52


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / one_in) of each stratum's n rows, adding `group_rows` and `drawn`.

    Rows with the lowest seeded hash of their unique `key` are selected, so the sample does not
    depend on row order or task retries. Row counts per band (hash range) locate each stratum's
    cutoff. Only the bands up to that cutoff are ranked, each in its own window partition.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    hashed_df = df.withColumn("_lot", xxhash64(lit(seed), key))
    hashed_df = hashed_df.withColumn("_band", shiftright("_lot", _BAND_SHIFT))
    band_keys = [*strata, "_band"]
    sampled_bands_df = (
        with_rows_before(
            hashed_df.groupBy(*band_keys).agg(count("*").alias("rows")), strata, "_band"
        )
        .withColumn("drawn", truncating_div(col("group_rows") + (one_in - 1), one_in))
        .filter(col("rows_before") < col("drawn"))
    )
    rank_in_band = row_number().over(
        Window.partitionBy(*band_keys).orderBy("_lot", key)
    )
    # Materialize the bands so Spark knows the table is small and shuffles only the matching rows.
    return (
        join_back(hashed_df, materialize(sampled_bands_df, "bands"), band_keys)
        .withColumn("_place", col("rows_before") + rank_in_band)
        .filter(col("_place") <= col("drawn"))
        .select(*df.columns, "group_rows", "drawn")
    )
