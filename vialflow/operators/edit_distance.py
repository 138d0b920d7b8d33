"""Fuzzy string matching by Levenshtein distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, levenshtein, lit, substr

from vialflow.functions.numbers import truncating_div


def match_within_edit_distance(
    texts_df: DataFrame, names_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return distinct `text` and `name` pairs within `max_distance` edits, with their `distance`.

    Each name is split into `max_distance + 1` segments, so at least one segment appears unchanged
    in a matching text, near its original position (Li, Deng, Wang and Feng, 2011). Joining on the
    segments therefore finds every match while generating few false candidates.
    """
    num_segments = max_distance + 1

    def extract_segment(column: str, shift: Column | int = 0) -> Column:
        start = truncating_div(col("name_length") * col("piece_no"), num_segments)
        end = truncating_div(col("name_length") * (col("piece_no") + 1), num_segments)
        return substr(column, start + shift + 1, end - start)

    segment_index = explode(lit(list(range(num_segments))))
    offsets = explode(lit(list(range(-max_distance, max_distance + 1))))
    name_segments_df = (
        names_df.select("name", length("name").alias("name_length"))
        .distinct()
        .withColumn("piece_no", segment_index)
        .withColumn("piece", extract_segment("name"))
    )
    text_segments_df = (
        texts_df.select("text")
        .distinct()
        .withColumn("growth", offsets)
        .withColumn("shift", offsets)
        # Edits before the segment must account for its shift, and edits after it for the remaining
        # length difference.
        .filter(F.abs("shift") + F.abs(col("growth") - col("shift")) <= max_distance)
        .withColumn("name_length", length("text") - col("growth"))
        .withColumn("piece_no", segment_index)
        .withColumn("piece", extract_segment("text", col("shift")))
    )
    return (
        text_segments_df.join(name_segments_df, ["name_length", "piece_no", "piece"])
        .select(
            "text", "name", levenshtein("text", "name", max_distance).alias("distance")
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
