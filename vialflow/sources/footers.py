"""Validate every Parquet file of a table against its declared schema, using only the footer.

Spark reads a column missing from a file as null, so a column renamed in newer files would silently
drop their rows or null out their values. Schema merging does not detect this, since the older files
still have the column. Each file is validated individually, and only its last few kilobytes are read.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from itertools import takewhile
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import from_arrow_type

from vialflow.filesystems import UnsupportedFilesystemError, arrow_location
from vialflow.sources.schemas import (
    DECLARED_SCHEMAS,
    MONEY_TYPE,
    IncompleteSourceError,
    SourceTypeMismatchError,
)
from vialflow.storage import read_tail
from vialflow.workers import Batches, map_batches, ship_package

NameNormalizer = Callable[[str], str]

SOUND = "sound"
MISSING = "missing"
MISTYPED = "mistyped"

# Up to this many footers, reading them on the driver is faster than launching a Spark job.
SMALL_SCAN_MAX_FILES = 16

_FILES_PER_TASK = 1000
_READER_THREADS = 16

# The narrower types that Spark can losslessly widen to each declared type.
_WIDENABLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    MONEY_TYPE: {
        f"decimal({int_digits + scale},{scale})"
        for int_digits in range(11)
        for scale in range(3)
    },
}


class ColumnMetadata(NamedTuple):
    """Footer metadata for one declared column in one file. `nulls` is None if statistics are missing."""

    table_name: str
    column_name: str
    status: str
    found_type: str | None
    file: str
    rows: int
    nulls: int | None


_COLUMN_METADATA_SCHEMA = pa.schema(
    zip(ColumnMetadata._fields, [*[pa.string()] * 5, pa.int64(), pa.int64()])
)


def require_sound_files(spark: SparkSession, table: str, files: Sequence[str]) -> None:
    """Raise `IncompleteSourceError` or `SourceTypeMismatchError` unless every file matches the schema."""
    if len(files) <= SMALL_SCAN_MAX_FILES:
        _raise_on_schema_mismatch(table, _scan_with_hadoop(spark, {table: files}))
    else:
        mismatches_df = scan_footers(spark, {table: files}).where(
            col("status") != SOUND
        )
        grouped = mismatches_df.groupBy("column_name", "status", "found_type")
        _raise_on_schema_mismatch(
            table, grouped.agg(F.min("file").alias("file")).collect()
        )


def with_footer_validation(stream_df: DataFrame, table: str) -> DataFrame:
    """Add a check to a file stream that fails the micro-batch if a file does not match the schema.

    The task that reads a file's first row also reads its footer, avoiding a second file listing.
    """
    ship_package(stream_df.sparkSession)
    fold = _get_name_normalizer(stream_df.sparkSession)

    @arrow_udf("boolean")
    def validate_footers(file_paths: pa.Array) -> pa.Array:
        table_files = [(table, file) for file in file_paths.drop_null().to_pylist()]
        _raise_on_schema_mismatch(
            table, _inspect_files(table_files, _read_footer_with_arrow, fold)
        )
        return pa.repeat(True, len(file_paths))

    first_row_path = when(col("_metadata.row_index") == 0, col("_metadata.file_path"))
    # Nondeterministic, so later filters cannot be pushed below this one and drop a file's first row.
    return stream_df.where(validate_footers.asNondeterministic()(first_row_path))


def scan_footers(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return a `ColumnMetadata` row per file and declared column, given file URIs as Spark lists them.

    Footers are read in parallel on the executors. If PyArrow does not support the file system,
    they are read through the driver's Hadoop client instead.
    """
    table_files = [(table, file) for table, paths in files.items() for file in paths]
    try:
        for filesystem_uri in {_get_filesystem_uri(file) for _, file in table_files}:
            _open_filesystem(filesystem_uri)
    except UnsupportedFilesystemError:
        return spark.createDataFrame(
            pa.table(_to_record_batch(_scan_with_hadoop(spark, files)))
        )
    num_tasks = max(
        ceil(len(table_files) / _FILES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    columns = [
        pa.array([entry[index] for entry in table_files], pa.string())
        for index in (0, 1)
    ]
    files_df = spark.createDataFrame(pa.table(columns, ["table_name", "file"]))
    schema = from_arrow_type(pa.struct(_COLUMN_METADATA_SCHEMA))
    scan_batches = partial(_scan_with_arrow, fold=_get_name_normalizer(spark))
    return map_batches(files_df.repartition(num_tasks, "file"), scan_batches, schema)


def _get_name_normalizer(spark: SparkSession) -> NameNormalizer:
    """Return a column name normalizer that matches the session's case sensitivity."""
    return (
        str
        if spark.conf.get("spark.sql.caseSensitive").lower() == "true"
        else str.lower
    )


def _raise_on_schema_mismatch(
    table: str, column_metadata: Iterable[ColumnMetadata]
) -> None:
    mismatches = [column for column in column_metadata if column.status != SOUND]
    mismatches.sort(
        key=lambda column: (
            list(DECLARED_SCHEMAS[table]).index(column.column_name),
            column.file,
        )
    )
    if missing := [column for column in mismatches if column.status == MISSING]:
        missing_names = dict.fromkeys(
            f"{table}.{column.column_name}" for column in missing
        )
        raise IncompleteSourceError(list(missing_names), missing[0].file)
    if mismatches:
        found_types = {
            f"{table}.{column.column_name}": column.found_type for column in mismatches
        }
        raise SourceTypeMismatchError(found_types, mismatches[0].file)


def _scan_with_arrow(batches: Batches, fold: NameNormalizer) -> Batches:
    for batch in batches:
        yield _to_record_batch(
            _inspect_files(
                list(zip(*batch.to_pydict().values())), _read_footer_with_arrow, fold
            )
        )


def _read_footer_with_arrow(file: str) -> pq.FileMetaData:
    filesystem, root = _open_filesystem(_get_filesystem_uri(file))
    return pq.read_metadata(
        root.rstrip("/") + unquote(urlsplit(file).path), filesystem=filesystem
    )


@cache
def _open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return arrow_location(uri)


def _scan_with_hadoop(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> Iterator[ColumnMetadata]:
    def read_footer(file: str) -> pq.FileMetaData:
        # A Parquet file ends with the footer, its 4-byte length, and a 4-byte magic number.
        tail = read_tail(spark, file, 1 << 13)
        required_bytes = int.from_bytes(tail[-8:-4], "little") + 8
        if tail.endswith(b"PAR1") and required_bytes > len(tail):
            tail = read_tail(spark, file, required_bytes)
        return pq.read_metadata(pa.BufferReader(tail))

    table_files = [(table, file) for table, paths in files.items() for file in paths]
    return _inspect_files(table_files, read_footer, _get_name_normalizer(spark))


def _inspect_files(
    table_files: Sequence[tuple[str, str]],
    read_footer: Callable[[str], pq.FileMetaData],
    fold: NameNormalizer,
) -> Iterator[ColumnMetadata]:
    def inspect_file(entry: tuple[str, str]) -> list[ColumnMetadata]:
        table, file = entry
        try:
            return list(_judge(table, file, read_footer(file), fold))
        except pa.ArrowInvalid as error:
            # Skip zero-byte files, as Spark does.
            if "size is 0 bytes" in str(error):
                return []
            raise ValueError(f"{file} is not a whole Parquet file") from error

    with ThreadPoolExecutor(_READER_THREADS) as pool:
        for column_metadata in pool.map(inspect_file, table_files):
            yield from column_metadata


def _judge(
    table: str, file: str, footer: pq.FileMetaData, fold: NameNormalizer
) -> Iterator[ColumnMetadata]:
    arrow_types = {
        fold(field.name): field.type for field in footer.schema.to_arrow_schema()
    }
    column_indexes = {
        fold(footer.schema.column(index).path): index
        for index in range(footer.num_columns)
    }
    partition_columns = _get_partition_columns(table, fold(file))
    for column, declared_type in DECLARED_SCHEMAS[table].items():
        found_type, null_count = None, None
        if column in column_indexes:
            # Spark stores timezone-aware timestamps as INT96, which PyArrow reports as timezone-naive.
            is_int96 = (
                footer.schema.column(column_indexes[column]).physical_type == "INT96"
            )
            found_type = (
                "timestamp" if is_int96 else _to_spark_type_name(arrow_types[column])
            )
            null_count = _null_count(footer, column_indexes[column])
        elif column in arrow_types:
            found_type = _to_spark_type_name(arrow_types[column])
        elif column in partition_columns:
            found_type = declared_type
        is_compatible = (
            found_type == declared_type
            or found_type in _WIDENABLE_TYPES.get(declared_type, ())
        )
        status = SOUND if is_compatible else MISTYPED if found_type else MISSING
        yield ColumnMetadata(
            table, column, status, found_type, file, footer.num_rows, null_count
        )


def _get_partition_columns(table: str, file: str) -> set[str]:
    """Return the partition columns in a file's path. Spark ignores directories above the table root."""
    *directories, file_name = file.split("/")
    if file_name == f"{table}.parquet" and file_name not in directories:
        return set()
    partition_dirs = takewhile(
        lambda directory: "=" in directory, reversed(directories)
    )
    return {directory.partition("=")[0] for directory in partition_dirs}


def _to_spark_type_name(arrow_type: pa.DataType) -> str:
    """Return the Spark type name, or the PyArrow name if Spark cannot read the type."""
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        return str(arrow_type)
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except PySparkTypeError:
        return str(arrow_type)


def _null_count(footer: pq.FileMetaData, column_index: int) -> int | None:
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    column_stats = [
        group.column(column_index).statistics for group in row_groups if group.num_rows
    ]
    has_null_counts = all(
        stats is not None and stats.has_null_count for stats in column_stats
    )
    return sum(stats.null_count for stats in column_stats) if has_null_counts else None


def _get_filesystem_uri(file: str) -> str:
    return urlsplit(file)._replace(path="/").geturl()


def _to_record_batch(column_metadata: Iterator[ColumnMetadata]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [column._asdict() for column in column_metadata], _COLUMN_METADATA_SCHEMA
    )
