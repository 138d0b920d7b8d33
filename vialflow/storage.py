"""Shared storage: small-file I/O on any Hadoop file system, and scratch space for a run."""

import errno
import logging
import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from vialflow.sources.schemas import to_ddl

log = logging.getLogger(__name__)

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# File systems with an atomic rename that fails if the destination exists.
_EXCLUSIVE_RENAME_SCHEMES = {
    "hdfs",
    "webhdfs",
    "swebhdfs",
    "abfs",
    "abfss",
    "ofs",
    "o3fs",
}

# Object stores with this capability support an atomic put-if-absent. Google Cloud Storage provides
# the same guarantee whenever overwrite is disabled.
_CONDITIONAL_PUT_OPTION = "fs.option.create.conditional.overwrite"

_active_scratch: ContextVar["Scratch | None"] = ContextVar("transient", default=None)


class Folder:
    """A directory on the file system given by its URI, such as HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._new_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    @property
    def absolute(self) -> str:
        """The fully qualified path, for sessions with another working directory or default file system."""
        return self._files.makeQualified(self._new_path(self.uri)).toString()

    @property
    def qualified(self) -> str:
        """The fully qualified path as a percent-encoded URI, for non-Hadoop readers."""
        return (
            self._files.makeQualified(self._new_path(self.uri)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def count(self, pattern: str = "[^._]*") -> int:
        """Count the entries matching a glob; by default, those that Spark's readers treat as data."""
        return len(self._files.globStatus(self._path(pattern)) or [])

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each entry matching a glob, sorted by path."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a file, or raise `FileExistsError` if it already exists.

        When concurrent writers create the same file, exactly one succeeds, because the file system
        checks for existence in the same operation that commits the file. File systems without such
        an operation leave a race window in which two could succeed, and a warning is logged.
        """
        final_path = self._path(name)
        self._files.mkdirs(final_path.getParent())
        # Resolve the path, since a mount table hides the underlying file system.
        parent = self._files.resolvePath(final_path.getParent())
        filesystem = parent.getFileSystem(self._files.getConf())
        final_path = self._new_path(parent, final_path.getName())
        scheme = parent.toUri().getScheme()
        has_conditional_put = scheme == "gs" or filesystem.hasPathCapability(
            parent, _CONDITIONAL_PUT_OPTION
        )
        if has_conditional_put and scheme not in _EXCLUSIVE_RENAME_SCHEMES:
            return _put_if_absent(
                filesystem, final_path, content, is_explicit=scheme != "gs"
            )

        temp_path = final_path.suffix(f".{uuid.uuid4().hex}.pending")
        try:
            with closing(filesystem.create(temp_path, False)) as stream:
                stream.write(content)
            _rename_if_absent(filesystem, temp_path, final_path, scheme)
        finally:
            filesystem.delete(temp_path, False)

    def _path(self, name: str):
        return self._new_path(self / name)


def _get_java_class(spark: SparkSession, name: str):
    """Look up a Java class by fully qualified name, in one Py4J call rather than one per segment."""
    return getattr(spark._jvm, name)


def _put_if_absent(filesystem, path, content: bytes, is_explicit: bool) -> None:
    builder = filesystem.createFile(path).overwrite(False)
    if is_explicit:
        builder = builder.must(_CONDITIONAL_PUT_OPTION, True)
    try:
        with closing(builder.build()) as stream:
            stream.write(content)
    except Py4JJavaError as error:
        if filesystem.exists(path):
            raise FileExistsError(path.toString()) from error
        raise


def _rename_if_absent(filesystem, temp_path, final_path, scheme: str) -> None:
    if scheme == "file":
        # On a local file system, a rename would overwrite an existing file, but a hard link fails.
        try:
            return os.link(temp_path.toUri().getPath(), final_path.toUri().getPath())
        except OSError as error:
            if error.errno not in (errno.EPERM, errno.ENOTSUP, errno.ENOSYS):
                raise
    if scheme not in _EXCLUSIVE_RENAME_SCHEMES:
        log.warning(
            "%s is not safe from a writer at the very same moment",
            final_path.toString(),
        )
    if filesystem.exists(final_path) or not filesystem.rename(temp_path, final_path):
        raise FileExistsError(final_path.toString())


class OwnedFolder(Folder):
    """A new, uniquely named directory under `parent`. Only this type of `Folder` can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        self._files.delete(self._new_path(self.uri), True)


def read_tail(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read the last `num_bytes` of the file at a percent-encoded URI, or the whole file if shorter."""
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
        _get_java_class(spark, "java.net.URI")(uri)
    )
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    with closing(filesystem.open(path)) as stream:
        stream.seek(max(filesystem.getFileStatus(path).getLen() - num_bytes, 0))
        return bytes(stream.readAllBytes())


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vialflow-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused directory path in shared storage."""
    return f"{shared_folder(spark)}/vialflow/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike caching, it also gives
    the optimizer accurate size statistics and enables column pruning in later steps.
    """
    if scratch := _active_scratch.get():
        return scratch.materialize(df)
    return _materialize_to_parquet(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def transient_results(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in the block on exit. Publish results inside the block."""
    with Scratch(spark, "transient") as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


class Scratch(OwnedFolder):
    """Shared storage for a computation's intermediate results, deleted when its `with` block exits.

    The final result must not read from it; store that with the module-level `materialize`.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, f"{shared_folder(spark)}/vialflow", label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def materialize(self, df: DataFrame) -> DataFrame:
        return _materialize_to_parquet(df, self / uuid.uuid4().hex)


class BucketedPartitionStore(OwnedFolder):
    """Rows in shared storage, partitioned by integer column `by`. Partitions can be deleted individually.

    Each partition is bucketed by `key`, so it can be grouped by that column without a shuffle. The
    bucket count is the larger of `buckets` and the shuffle partition count, capped at Spark's limit.
    """

    def __init__(
        self, spark: SparkSession, label: str, by: str, key: str, buckets: int
    ):
        super().__init__(spark, f"{shared_folder(spark)}/vialflow", label)
        min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self._bucketing = f"CLUSTERED BY ({key}) INTO {min(max(buckets, min_buckets), max_buckets)} BUCKETS"
        self._spark = spark
        self._by = by
        self._columns = {}

    def add(self, df: DataFrame) -> None:
        """Append rows and merge their schema. Columns missing from some rows read as null there."""
        columns = {name: data_type for name, data_type in df.dtypes if name != self._by}
        self._columns |= columns
        layout = f"PARTITIONED BY ({self._by} int) {self._bucketing}"
        with self._table(self.absolute, columns, layout) as table:
            df.select(*columns, self._by).write.insertInto(table)

    @property
    def rows(self) -> DataFrame:
        return self._spark.read.schema(to_ddl(self._columns)).parquet(self.uri)

    def __getitem__(self, partition_value: int) -> DataFrame:
        partition_path = f"{self.absolute}/{self._by}={partition_value:d}"
        with self._table(partition_path, self._columns, self._bucketing) as table:
            return self._spark.table(table)

    def discard_part(self, partition_value: int) -> None:
        self._files.delete(self._path(f"{self._by}={partition_value:d}"), True)

    @contextmanager
    def _table(
        self, location: str, columns: Mapping[str, str], layout: str
    ) -> Iterator[str]:
        """Create a temporary external table, as bucketing requires. Its files and DataFrames outlive it."""
        name = f"vialflow_{uuid.uuid4().hex}"
        create_sql = f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet {layout} LOCATION {{folder}}"
        self._spark.sql(create_sql, folder=location)
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
