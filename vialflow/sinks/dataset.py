"""Versioned datasets with atomic overwrites.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed run leaves
readers with no data. Here each run writes to its own folder and then creates a small commit file
that points to it. Readers use the latest commit:

    <root>/_commits/000000000002.json
    <root>/data/000000000002-<random>/<part>/...

Commit numbers provide optimistic concurrency control. A run can only commit the version after the
one it started from, and each commit file can be created only once. Exactly one of several
concurrent runs therefore publishes, a stalled run can never overwrite a later result, and a crashed
run cannot leave a stale lock.

Files from earlier runs are never deleted, since readers may still be using them;
`list_superseded_folders` lists the folders that can be expired.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import count
from pathlib import PurePosixPath
from typing import Any, NotRequired, TypedDict
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vialflow.storage import Folder, OwnedFolder

COMMITS_DIR = "_commits"


class Overtaken(FileExistsError):
    """Another run has published since this one started, so this one has published nothing."""


class NotPublishedError(LookupError):
    """The requested part does not exist, or the dataset has not been published yet."""


class DatePartition(TypedDict):
    folder: str
    checksum: str


class Part(TypedDict):
    """A table stored in `folder`, or in `dates` partitions that may come from earlier runs."""

    folder: str
    schema: str
    dates: NotRequired[dict[str, DatePartition]]


@dataclass(frozen=True)
class Version:
    """A published snapshot of a dataset: its named parts and commit metadata (`facts`)."""

    spark: SparkSession
    root: Folder
    number: int = 0
    parts: dict[str, Part] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        if name not in self.parts:
            raise NotPublishedError(
                f"{self.root.uri} has no published part called {name}"
            )
        return self.root / self.parts[name]["folder"]

    def named(self, name: str) -> list[str]:
        """Return the part names that match `name` or `name/<suffix>`."""
        return [part for part in self.parts if part.partition("/")[0] == name]

    def read(self, *names: str) -> DataFrame:
        """Read one or more Parquet parts that share a schema."""
        if not names:
            raise NotPublishedError(f"nothing is published in {self.root.uri}")
        paths = [self.path(name) for name in names]
        return self.spark.read.schema(self.parts[names[0]]["schema"]).parquet(*paths)


class Draft:
    """The uncommitted next version of a dataset, not yet visible to readers."""

    def __init__(self, previous: Version):
        self.previous = previous
        self.number = previous.number + 1
        self.folder = OwnedFolder(
            previous.spark, previous.root / "data", f"{self.number:012d}"
        )
        self.parts: dict[str, Part] = {}
        self.facts: dict[str, Any] = {}

    def add(self, name: str, schema: StructType) -> str:
        """Register a part and return its output path."""
        self.parts[name] = Part(
            folder=f"data/{self.folder.name}/{name}", schema=schema.toDDL()
        )
        return self.folder / name

    def write(self, name: str, rows: DataFrame) -> int:
        """Write `rows` as a Parquet part and return the row count."""
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            self.add(name, rows.schema)
        )
        return observation.get["rows"]

    def write_split(self, rows: DataFrame, by: str, always: Iterable[str] = ()) -> None:
        """Partition `rows` by the column `by` in one pass, writing a part named after each value.

        Parts listed in `always` are created even if they are empty.
        """
        rows.write.partitionBy(by).parquet(self.folder / by)
        data_df = rows.drop(by)
        schema = data_df.schema.toDDL()
        for partition_dir in self.folder.names(f"{by}/{by}=*"):
            folder = f"data/{self.folder.name}/{by}/{partition_dir}"
            self.parts[unquote(partition_dir.removeprefix(f"{by}="))] = Part(
                folder=folder, schema=schema
            )
        for name in always:
            if name not in self.parts:
                self.write(name, data_df.filter("false"))

    def keep(self, names: Iterable[str]) -> None:
        """Carry over parts from the previous version without rewriting their files."""
        self.parts.update({name: self.previous.parts[name] for name in names})


class Dataset:
    """A versioned output folder whose parts are replaced together atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none.

        Commit numbers are contiguous, so an exponential search finds the latest in a few probes.
        Listing the commits would get slower with every streaming batch.
        """

        def is_uncommitted(number: int) -> bool:
            return not self.root.exists(_commit_file_path(number))

        upper_bound = next(
            filter(is_uncommitted, (2**exponent for exponent in count()))
        )
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )
        commit = (
            json.loads(self.root.read_text(_commit_file_path(latest))) if latest else {}
        )
        return Version(self.spark, self.root, latest, **commit)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield an empty draft and commit it if the block exits without an error.

        Raises `Overtaken` if another run has published since the block began. Read the input inside
        the block so that a stale result cannot overwrite one built from newer input.
        """
        draft = Draft(self.current())
        try:
            yield draft
        except Exception:
            draft.folder.discard()
            raise
        commit_path = _commit_file_path(draft.number)
        commit_json = json.dumps({"parts": draft.parts, "facts": draft.facts}, indent=1)
        try:
            self.root.create_text(commit_path, commit_json)
        except FileExistsError as error:
            # A request retried after a lost response finds its own commit, which is not a conflict.
            if self.root.read_text(commit_path) != commit_json:
                draft.folder.discard()
                raise Overtaken(
                    f"another run has published to {self.root.uri}"
                ) from error

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or abandoned runs, excluding in-progress drafts.

        If some of a run's parts or date partitions are still referenced, only its unreferenced
        subfolders are listed.
        """
        version, referenced = self.current(), set()
        for part in version.parts.values():
            entries = part["dates"].values() if "dates" in part else [part]
            referenced.update(entry["folder"] for entry in entries)
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            if folder in referenced:
                return
            if folder not in ancestors:
                yield self.root / folder
                return
            for name in self.root.names(f"{folder}/[^._]*"):
                yield from find_unreferenced(f"{folder}/{name}")

        return [
            folder
            for run_dir in self.root.names("data/*")
            if int(run_dir.partition("-")[0]) <= version.number
            for folder in find_unreferenced(f"data/{run_dir}")
        ]


def publish_table(rows: DataFrame, target: str) -> DataFrame:
    """Publish `rows` as the only table of the dataset at `target` and read it back."""
    with Dataset(rows.sparkSession, target).publish() as draft:
        draft.facts["rows"] = draft.write("table", rows)
    return read_table(rows.sparkSession, target)


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """Read the table most recently written to `target` by `publish_table`."""
    return Dataset(spark, target).current().read("table")


def list_superseded_folders(spark: SparkSession, target: str) -> list[str]:
    """List the unreferenced folders from earlier runs in `target`, for the caller to expire."""
    return Dataset(spark, target).unused_folders()


def _commit_file_path(number: int) -> str:
    return f"{COMMITS_DIR}/{number:012d}.json"
