"""Ingest the change feed into an append-only log table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from vialflow.functions.clock import epoch_seconds
from vialflow.functions.nulls import is_true
from vialflow.streaming.feeds import Feeds
from vialflow.streaming.job import StreamJob

KNOWN_OPS = ["insert", "update", "delete"]


def change_ingest(
    feeds: Feeds, target: str, late_after_seconds: int = 3600
) -> StreamJob:
    """Append deduplicated changes to `<target>/log`, partitioned by change date, flagging late ones.

    Changes with an unknown op go to `<target>/quarantine`. Both are Spark file sinks, which commit
    exactly once and can be read by downstream streams. Duplicates are dropped no matter how late
    they arrive, because the state store retains every `change_id`.
    """
    lag_seconds = epoch_seconds(col("published_at")) - epoch_seconds(col("changed_at"))
    changes_df = feeds.stream("booking_changes").withColumns(
        {
            "lag_seconds": lag_seconds,
            "is_late": is_true(lag_seconds > late_after_seconds),
            "changed_on": col("changed_at").cast("date"),
        }
    )

    def build_writer(df: DataFrame, sink_name: str) -> DataStreamWriter:
        return (
            df.dropDuplicates(["change_id"])
            .writeStream.format("parquet")
            .partitionBy("changed_on")
            .options(
                path=f"{target}/{sink_name}",
                checkpointLocation=f"{target}/checkpoint/{sink_name}",
            )
        )

    is_valid = col("op").isNotNull() & col("op").isin(KNOWN_OPS)
    return StreamJob(
        feeds,
        [
            build_writer(changes_df.filter(is_valid), "log"),
            build_writer(changes_df.filter(~is_valid), "quarantine"),
        ],
        lambda: feeds.spark.read.schema(changes_df.schema).parquet(f"{target}/log"),
    )
