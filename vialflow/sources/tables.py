"""A common interface for reading source tables from Parquet directories or the Spark catalog."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from copy import copy
from datetime import date, timedelta
from os import PathLike
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from vialflow.concurrency import run_concurrently
from vialflow.sinks.dataset import Dataset
from vialflow.sinks.date_folders import (
    NULL_DATE_PARTITION,
    has_date_partitions,
    read_date_partitions,
)
from vialflow.sources.footers import require_sound_files
from vialflow.sources.schemas import (
    BOOKING_TABLES,
    DECLARED_SCHEMAS,
    LOOKUP_SCHEMAS,
    TABLE_SCHEMAS,
    IncompleteSourceError,
    SkippedFilesError,
    to_ddl,
    require_columns,
)
from vialflow.storage import Folder

_ISO_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


class Tables(ABC):
    """Source tables, accessed by name and read with their declared schemas.

    Opening a table fails if the table or a declared column is missing, since it would otherwise
    read as all null. Extra columns and column order are ignored.
    """

    # Whether the large tables can be joined on their id without a shuffle.
    is_bucketed = False

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def lookup(self, kind: str) -> DataFrame:
        """Return one of the lookup tables in `LOOKUP_SCHEMAS`."""
        return self["lookups"].filter(col("kind") == kind).select(*LOOKUP_SCHEMAS[kind])

    def between(self, first: date, last: date) -> Self:
        """Return these tables, pruning bookings outside the date range and their test rows if possible."""
        return self

    def narrowed(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the rows that `key_filter` selects by key, pushing the filter down as far as possible."""
        return key_filter(self[name])

    def require(self, names: Iterable[str], at_once: int = len(TABLE_SCHEMAS)) -> None:
        """Open and validate these tables concurrently, so a job fails before doing any work."""
        run_concurrently(self.spark, names, self.__getitem__, at_once)

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Open a table."""


class ParquetTables(Tables):
    """Tables in a directory, stored either as `<name>.parquet` or as parts of a published dataset.

    A dataset is pinned to its current version, so all tables come from one snapshot even if another
    version is published while a job runs. Opening a table validates the column names and types in
    the footer of every file Spark will read, skipping files already in `checked` and adding the
    rest to that set. A table with files that Spark would not discover is rejected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, checked: set[str] | None = None
    ):
        super().__init__(spark)
        self._checked = set() if checked is None else checked
        self._published = Dataset(spark, folder).current()
        self._days: list[str] | None = None

    def between(self, first: date, last: date) -> Self:
        """Return a copy that prunes `booking_date` partitions outside the range without listing them."""
        days = [
            str(first + timedelta(days=offset))
            for offset in range((last - first).days + 1)
        ]
        pruned = copy(self)
        pruned._opened, pruned._days = {}, days
        return pruned

    def unchecked(self, name: str) -> DataFrame:
        """Read a table without schema validation. Columns missing from a file read as null."""
        try:
            df = self._scan(
                self.spark.read.schema(to_ddl(DECLARED_SCHEMAS[name])), name
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise IncompleteSourceError([name]) from error
            raise
        # Spark appends partition columns at the end, so restore the declared columns and order.
        return (
            df
            if df.columns == list(DECLARED_SCHEMAS[name])
            else df.select(*DECLARED_SCHEMAS[name])
        )

    def _read(self, name: str) -> DataFrame:
        if not self._published.named(name):
            _require_consistent_layout(
                name, Folder(self.spark, self._published.root / f"{name}.parquet")
            )
        df = self.unchecked(name)
        unchecked_files = [
            file for file in df.inputFiles() if file not in self._checked
        ]
        require_sound_files(self.spark, name, unchecked_files)
        self._checked.update(unchecked_files)
        return df

    def _scan(self, reader: DataFrameReader, name: str) -> DataFrame:
        if has_date_partitions(self._published, name):
            return read_date_partitions(reader, self._published, name, self._days)
        part_paths = [
            self._published.path(part) for part in self._published.named(name)
        ]
        paths = part_paths or [self._published.root / f"{name}.parquet"]
        if self._days is not None and self._is_dated_elsewhere(name, paths):
            folder = Folder(self.spark, paths[0])
            partitions = (f"booking_date={day}" for day in self._days)
            paths = [
                folder / partition
                for partition in partitions
                if folder.exists(partition)
            ]
            reader = reader.option("basePath", folder.uri)
        return reader.parquet(*paths)

    def _is_dated_elsewhere(self, name: str, paths: list[str]) -> bool:
        """Return whether this is a booking table that an external writer partitioned by date.

        Partitions are looked up by directory name, so all must use the ISO date format. Otherwise
        Spark lists them all and prunes by partition value.
        """
        if len(paths) > 1 or name not in BOOKING_TABLES:
            return False
        folder = Folder(self.spark, paths[0])
        return (
            0
            < folder.count(f"booking_date={{{_ISO_DATE_GLOB},{NULL_DATE_PARTITION}}}")
            == folder.count()
        )


def _require_consistent_layout(table: str, folder: Folder) -> None:
    """Reject what Spark silently skips: non-partition subdirectories, and files beside partitions."""
    skipped = []
    if not (num_partitions := folder.count("[^._]*=*")):
        skipped = folder.names("[^._]*/[^._]*")
    elif num_partitions < folder.count():
        skipped = [name for name in folder.names("[^._]*") if "=" not in name]
    elif (
        0 < folder.count(f"{{{','.join(DECLARED_SCHEMAS[table])}}}=*") < num_partitions
    ):
        _validate_partition_column_names(table, folder)
    if skipped:
        raise SkippedFilesError(table, skipped[0])


def _validate_partition_column_names(table: str, folder: Folder) -> None:
    """Report a declared partition column as missing if some partition directories use another name."""
    dir_by_column = {
        name.partition("=")[0].lower(): name for name in folder.names("[^._]*=*")
    }
    missing = [
        f"{table}.{column}"
        for column in dir_by_column
        if column in DECLARED_SCHEMAS[table]
    ]
    if renamed_dirs := [
        name
        for column, name in dir_by_column.items()
        if column not in DECLARED_SCHEMAS[table]
    ]:
        raise IncompleteSourceError(missing, folder / renamed_dirs[0])


class CatalogTables(Tables):
    """Tables in a Spark catalog database, with the layout written by `jobs.layout`."""

    is_bucketed = True

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self._database = database

    def _read(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(f"{self._database}.{name}"):
            raise IncompleteSourceError([name])
        df = self.spark.table(f"{self._database}.{name}")
        require_columns(name, df.columns)
        files = [file for file in df.inputFiles() if file.endswith(".parquet")]
        require_sound_files(self.spark, name, files)
        return df.select(
            [
                col(column).cast(data_type)
                for column, data_type in TABLE_SCHEMAS[name].items()
            ]
        )


Source = str | PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open `source`, which is a Parquet directory, `catalog:<database>`, or an existing `Tables`."""
    if isinstance(source, Tables):
        return source
    scheme, _, database = str(source).partition(":")
    return (
        CatalogTables(spark, database)
        if scheme == "catalog"
        else ParquetTables(spark, source)
    )
