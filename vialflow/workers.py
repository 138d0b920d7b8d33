"""Utilities for running this package's Python functions on executors."""

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vialflow.storage import Folder, new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Spark's 64 MB default is too large: each batch is copied several times, off-heap and in each worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

_PACKAGE_DIR = Path(__file__).parent
_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it.

    Also set a small Arrow batch size, unless the session already configures one.
    """
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    )
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
        for path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.write(path, path.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, new_scratch_path(spark, "code"))
    zip_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    folder.create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / zip_name)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, task: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `task` with `mapInArrow`, making this package importable on the executors.

    When a task finishes, its worker releases unused memory to the operating system.
    """
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release_memory, task=task), schema)


def release_memory() -> None:
    """Release this process's unused memory to the operating system.

    Arrow and the C allocator both retain freed memory, and Spark reuses Python workers across
    tasks. An idle worker would otherwise stay at its peak memory usage, competing with the JVM
    during joins and sorts.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _run_and_release_memory(
    batches: Batches, task: Callable[[Batches], Batches]
) -> Batches:
    yield from task(batches)
    release_memory()
