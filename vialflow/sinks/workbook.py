"""Excel (`.xlsx`) sink that preserves numeric and text cell types.

Implemented as a Spark data source. Each task attempt streams its rows to its own files in a staging
folder and reports them in its commit message. The reported files are moved to their final names
only after all tasks succeed, so output from lost, duplicate or failed attempts never ends up in the
workbook, and a failed job leaves no files behind.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructType

from vialflow.filesystems import arrow_location
from vialflow.sinks import xlsx
from vialflow.sinks.sheet import format_cells
from vialflow.storage import Folder
from vialflow.workers import Batches, map_batches, ship_package

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"

# Spreadsheet applications slow down well before a sheet reaches its row limit.
ROWS_PER_FILE = 100_000


def cast_to_cell_types(df: DataFrame, duration_cols: Collection[str] = ()) -> DataFrame:
    """Keep integer and decimal columns as is, and format durations and all others as strings."""
    numeric_cols = {
        f.name for f in df.schema if isinstance(f.dataType, IntegralType | DecimalType)
    }
    return format_cells(df, duration_cols, unchanged=numeric_cols - set(duration_cols))


def write_workbook(
    cells: DataFrame,
    path: str,
    headers: Mapping[str, str],
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Write the output of `cast_to_cell_types` to a new folder and return the row count.

    Each file has one sheet with a header row, and row order is preserved across files sorted by
    name. Empty input produces one header-only file. Nulls and empty strings become blank cells.
    Values that exceed Excel's limits are written untruncated, and a warning is logged.
    """
    spark = cells.sparkSession
    folder = Folder(cells.sparkSession, path)
    arrow_location(folder.qualified)
    ship_package(spark)
    spark.dataSource.register(WorkbookSource)
    writer = cells.withColumnsRenamed(dict(headers)).write.format(WorkbookSource.name())
    writer.option("rowsPerFile", rows_per_file).save(folder.qualified, mode="append")
    manifest = json.loads(folder.read_text(MANIFEST))
    if manifest["oversized_cells"]:
        log.warning(
            "%d cells in %s exceed what Excel keeps", manifest["oversized_cells"], path
        )
    return manifest["rows"]


def read_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read each data row as its `file`, its `row_no` in that file, and its `cells`.

    Each cell has a `header`, its stored `type` (`number`, `text` or `blank`), and its exact text
    as `value`.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    )
    return map_batches(
        files_df.select(substring_index("path", "/", -1).alias("file"), "content"),
        _parse_workbook_files,
        "file string, row_no bigint, cells array<struct<header:string, type:string, value:string>>",
    )


class WorkbookSource(DataSource):
    """Data source for the `workbook` format. Supports string, integer and decimal columns."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        for column in schema:
            if not isinstance(column.dataType, StringType | IntegralType | DecimalType):
                raise ValueError(f"{column.name} is neither text nor an exact number")
        rows_per_file = int(self.options.get("rowsPerFile", ROWS_PER_FILE))
        if not 0 < rows_per_file < xlsx.MOST_ROWS:
            raise ValueError(
                f"a sheet has 1 to {xlsx.MOST_ROWS - 1} rows below its header"
            )
        fs, folder = arrow_location(self.options["path"])
        if fs.get_file_info(f"{folder}/{MANIFEST}").is_file:
            raise FileExistsError(f"{folder} holds a workbook already")
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        fs.create_dir(f"{folder}/{staging_dir}")
        return _WorkbookWriter(
            self.options["path"], staging_dir, schema.names, rows_per_file
        )


@dataclass
class _StagedFilesMessage(WriterCommitMessage):
    """Commit message listing the files staged by a successful task attempt."""

    partition: int
    files: list[str] = field(default_factory=list)
    rows: int = 0
    oversized_cells: int = 0


@dataclass
class _WorkbookWriter(DataSourceArrowWriter):
    uri: str
    staging: str
    headers: list[str]
    rows_per_file: int

    def write(self, iterator: Batches) -> _StagedFilesMessage:
        fs, folder = arrow_location(self.uri)
        message = _StagedFilesMessage(TaskContext.get().partitionId())
        try:
            for _, chunks in groupby(
                _split_batches_by_file(iterator, self.rows_per_file),
                lambda chunk: chunk[0],
            ):
                message.files.append(f"{folder}/{self.staging}/{uuid.uuid4().hex}")
                with fs.open_output_stream(message.files[-1]) as file:
                    num_rows, num_oversized = xlsx.write(
                        file, self.headers, (batch for _, batch in chunks)
                    )
                message.rows += num_rows
                message.oversized_cells += num_oversized
        except BaseException:
            # A task attempt can outlive its job, in which case `abort` would miss these files.
            for staged_path in message.files:
                with suppress(FileNotFoundError):
                    fs.delete_file(staged_path)
            raise
        return message

    def commit(self, messages: list[_StagedFilesMessage]) -> None:
        fs, folder = arrow_location(self.uri)
        fs.create_dir(folder)
        sorted_messages = sorted(messages, key=lambda message: message.partition)
        staged_files = [file for message in sorted_messages for file in message.files]
        file_names = [
            f"part-{index:06d}.xlsx" for index in range(max(len(staged_files), 1))
        ]
        for file, name in zip(staged_files, file_names):
            fs.move(file, f"{folder}/{name}")
        if not staged_files:
            with fs.open_output_stream(f"{folder}/{file_names[0]}") as file:
                xlsx.write(file, self.headers, [])
        self._discard_staging()
        manifest = {
            "files": file_names,
            "rows": sum(message.rows for message in sorted_messages),
            "oversized_cells": sum(
                message.oversized_cells for message in sorted_messages
            ),
        }
        with fs.open_output_stream(f"{folder}/{MANIFEST}") as file:
            file.write(json.dumps(manifest, indent=1).encode())

    def abort(self, messages: list[_StagedFilesMessage | None]) -> None:
        self._discard_staging()

    def _discard_staging(self) -> None:
        fs, folder = arrow_location(self.uri)
        with suppress(FileNotFoundError):
            fs.delete_dir(f"{folder}/{self.staging}")


def _split_batches_by_file(
    batches: Batches, rows_per_file: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at file boundaries and yield `(file_index, batch)` pairs."""
    row_offset = 0
    for remaining in batches:
        while len(remaining):
            file_index, rows_in_file = divmod(row_offset, rows_per_file)
            batch = remaining[: rows_per_file - rows_in_file]
            remaining = remaining[rows_per_file - rows_in_file :]
            row_offset += len(batch)
            yield file_index, batch


def _parse_workbook_files(batches: Batches) -> Batches:
    for batch in batches:
        for file_name, content in zip(*batch.columns):
            for parsed_batch in xlsx.read(pa.BufferReader(content.as_buffer())):
                yield parsed_batch.add_column(
                    0, "file", pa.repeat(file_name, len(parsed_batch))
                )
