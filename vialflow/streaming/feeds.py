"""Input sources for streaming jobs."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from vialflow.filesystems import UnsupportedFilesystemError, arrow_location
from vialflow.sources.absence import build_sentinel_schema, fail_on_missing_columns
from vialflow.sources.footers import with_footer_validation
from vialflow.sources.schemas import CORRECTION_FEEDS, DECLARED_SCHEMAS, to_ddl
from vialflow.sources.tables import ParquetTables, Tables
from vialflow.storage import Folder, new_scratch_path

# Spark's `maxFileAge` cannot be disabled, so use a value that no file will exceed.
_UNLIMITED_FILE_AGE_DAYS = 1_000_000

# A micro-batch reads only some of a replay's files. Small row groups spread them across all cores.
_ROW_GROUP_BYTES = 8 << 20


class Feeds:
    """Source tables, some of which are `<name>.parquet` directories that keep receiving new files.

    `partitions` is the number of partitions for each micro-batch and its state, defaulting to the
    session's shuffle partitions. A stream keeps the value it was first started with.

    A stream tracks every file it has read. With `file_age_days`, it evicts entries for files modified
    more than that many days before the newest file, and also ignores new files that are that old.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files_per_batch: int = 1000,
        partitions: int | None = None,
        file_age_days: int | None = None,
    ):
        self.spark = spark
        self.partitions = partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._folder = Folder(spark, folder)
        self._files_per_batch = files_per_batch
        self._file_age = f"{file_age_days or _UNLIMITED_FILE_AGE_DAYS}d"
        self._checked: set[str] = set()

    def tables(self) -> Tables:
        """Return the current tables for static lookups. Each file's footer is validated only once."""
        return ParquetTables(self.spark, self._folder.uri, self._checked)

    def corrected_tables(self) -> list[str]:
        """Return the tables whose feed in `CORRECTION_FEEDS` exists, even as an empty directory."""
        return [name for name, feed in CORRECTION_FEEDS.items() if self._has(feed)]

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. A file that does not match the schema fails the stream.

        If PyArrow does not support the file system, rows are validated instead of footers. A type
        mismatch Spark tolerates, such as a timezone-aware timestamp, is then only caught on restart.
        """
        self.tables().require([name])
        path = self._folder / f"{name}.parquet"
        max_files = self._files_per_batch
        try:
            arrow_location(self._folder.qualified)
        except UnsupportedFilesystemError:
            return fail_on_missing_columns(
                self._follow(build_sentinel_schema(name), path, max_files), name
            )
        return with_footer_validation(
            self._follow(to_ddl(DECLARED_SCHEMAS[name]), path, max_files), name
        )

    def _has(self, name: str) -> bool:
        return self._folder.exists(f"{name}.parquet")

    def _follow(
        self, schema: StructType | str, path: str, files_per_batch: int
    ) -> DataFrame:
        read_options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": self._file_age,
        }
        return (
            self.spark.readStream.schema(schema).options(**read_options).parquet(path)
        )


class ReplayFeeds(Feeds):
    """Static tables replayed unchanged as streams, in about `batches` micro-batches per release.

    Streaming queries cannot coalesce small partitions at runtime, so the default partition count
    is capped at the number of cluster cores.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batches: int = 3,
        partitions: int | None = None,
    ):
        super().__init__(spark, folder, partitions=partitions)
        self.partitions = partitions or min(
            self.partitions, spark.sparkContext.defaultParallelism
        )
        self._batches = batches
        self._landing = Folder(spark, new_scratch_path(spark, "replay"))
        self._released_files: dict[str, int] = {}

    def release(self, name: str, rows: Column | str = "true") -> None:
        """Copy a table's rows matching the `rows` filter to its feed, since streams read whole files."""
        self.deliver(name, self.tables()[name].filter(rows))

    def deliver(self, name: str, df: DataFrame, rows: int | None = None) -> None:
        """Append `df` to the feed `name`, which does not have to be one of the stored tables.

        Pass the row count as `rows` to avoid evaluating `df` a second time just to count it.
        """
        landing_dir = Folder(self.spark, self._landing / name)
        initial_file_count = landing_dir.count()
        rows_per_file = math.ceil(
            (df.count() if rows is None else rows) / self._batches
        )
        write_options = {
            "maxRecordsPerFile": rows_per_file,
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        df.write.options(**write_options).parquet(landing_dir.uri, mode="append")
        self._released_files[name] = landing_dir.count() - initial_file_count

    def stream(self, name: str) -> DataFrame:
        """Stream a table's released rows, or the whole table if `release` was not called for it."""
        if name not in self._released_files:
            self.release(name)
        files_per_batch = math.ceil(self._released_files[name] / self._batches)
        return self._follow(
            to_ddl(DECLARED_SCHEMAS[name]), self._landing / name, files_per_batch
        )

    def _has(self, name: str) -> bool:
        return name in self._released_files or super()._has(name)
