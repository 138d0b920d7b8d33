"""Start, stop and resume streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vialflow.storage import transient_results
from vialflow.streaming.feeds import Feeds

# Late rows are never dropped, so use RocksDB to let state grow beyond the heap. Values already set
# on the Spark session take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that maintain a result from `feeds`, plus a function to `read` it.

    Checkpoints are stored in the same target directory as the result, so a job recreated for that
    target resumes where it stopped. `tick` is called about once a second while the queries run,
    for time-based work that must happen even when no data arrives.
    """

    feeds: Feeds
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]
    tick: Callable[[], None] = lambda: None

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._run(availableNow=True)
        return self.read()

    def follow(self, interval: str = "1 minute") -> None:
        """Run on a processing-time trigger until a query fails or is stopped."""
        self._run(processingTime=interval)

    def _run(self, **trigger: bool | str) -> None:
        spark = self.feeds.spark
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(self.feeds.partitions)
        with ExitStack() as stack:
            active_queries = []
            # Each query copies the session config at startup, so a temporary override is enough.
            with _override_conf(spark, settings):
                for writer in self.writers:
                    active_queries.append(writer.trigger(**trigger).start())
                    stack.callback(active_queries[-1].stop)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
                self.tick()


def foreach_batch_writer(
    rows: DataFrame, target: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new or updated rows and ID to `process_batch`."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with transient_results(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = rows.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    return writer.option("checkpointLocation", f"{target}/checkpoint")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` within the context, which also gives the optimizer size statistics.

    Lineage is preserved, so Spark can recompute partitions if an executor is lost.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in settings.items():
            previous_value = spark.conf.get(name, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield
