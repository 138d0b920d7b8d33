"""Streaming sink tables that are updated per micro-batch with exactly-once semantics.

Each batch writes only its own rows, as a new dataset part, and its batch ID is recorded in the
same commit. A batch that Spark replays after a restart is detected by that ID and skipped.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from vialflow.operators.joins import range_pruned_semi_join
from vialflow.operators.ordered import last_per_group
from vialflow.sinks.dataset import Dataset, Draft, Version

# Every 8th batch compacts the parts of the previous 7, every 64th those of the previous 63, and
# so on. This keeps both read amplification and write amplification logarithmic.
_COMPACTION_FAN_IN = 8


class _BatchTable:
    """Base table whose files are sorted by `order`, so filters on it can skip most rows."""

    _sorts_each_batch = True

    def __init__(self, spark: SparkSession, root: str, order: Sequence[str] = ()):
        self.dataset = Dataset(spark, root)
        self._order = order

    def exists(self) -> bool:
        return bool(self.dataset.current().parts)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, for writers without their own IDs."""
        return self.dataset.current().facts.get("batch", -1) + 1

    def stored(self) -> DataFrame:
        """Return the raw rows of all parts, including superseded rows."""
        version = self.dataset.current()
        return version.read(*version.parts)

    def last_part(self) -> DataFrame:
        """Return the rows written by the last batch, including any batches it compacted."""
        version = self.dataset.current()
        return version.read(*list(version.parts)[-1:])

    def _commit(
        self,
        rows: DataFrame,
        batch: int,
        merge_fn: Callable[[DataFrame, bool], DataFrame],
        **facts: Any,
    ) -> None:
        """Commit a batch idempotently, compacting earlier parts when due.

        `merge_fn` receives the rows being compacted and whether this is a full compaction.
        Pass a callable for any value in `facts` that is only available after the write.
        """
        last_batch = self.dataset.current().facts.get("batch", batch - 1)
        if batch < last_batch:
            raise ValueError(
                f"{self.dataset.root.uri} is ahead of the stream's checkpoint"
            )
        if batch == last_batch:
            # A replayed batch must still be evaluated so that the streaming state advances.
            rows.write.format("noop").mode("append").save()
            return
        with self.dataset.publish() as draft:
            parts = list(draft.previous.parts)
            num_retained = max(len(parts) - _num_parts_to_compact(draft.number), 0)
            if parts[num_retained:]:
                rows = merge_fn(
                    rows.unionByName(draft.previous.read(*parts[num_retained:])),
                    num_retained == 0,
                )
            draft.keep(parts[:num_retained])
            should_sort = self._sorts_each_batch or parts[num_retained:]
            self._write(
                draft, self._sorted(rows) if should_sort else rows, batch, facts
            )

    def _replace(self, rows: DataFrame, batch: int, facts: dict[str, Any]) -> None:
        with self.dataset.publish() as draft:
            self._write(draft, self._sorted(rows), batch, facts)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self._order) if self._order else rows

    def _write(
        self, draft: Draft, rows: DataFrame, batch: int, facts: dict[str, Any]
    ) -> None:
        draft.write(f"up-to-{batch}", rows)
        resolved_facts = {
            name: value() if callable(value) else value for name, value in facts.items()
        }
        draft.facts.update(resolved_facts, batch=batch)


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch: int, **facts: Any) -> None:
        self._commit(rows, batch, lambda df, _: df, **facts)

    def replace(self, rows: DataFrame, batch: int, **facts: Any) -> None:
        """Overwrite the table with `rows`."""
        self._replace(rows, batch, facts)

    def read(self) -> DataFrame:
        return self.stored()

    def unseen(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the subset of `rows` whose key is not yet in the table."""
        if not self.exists():
            return rows
        return rows.join(
            range_pruned_semi_join(self.read(), key, rows), key, "left_anti"
        )


class UpsertTable(_BatchTable):
    """A table with one row per key, where newer rows replace or delete older ones.

    Ties are broken in favor of the row with the greatest values in the `ties` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        ties: Sequence[str] = (),
    ):
        super().__init__(spark, root, order)
        self.keys, self._ties = keys, ties

    def upsert(
        self,
        rows: DataFrame,
        batch: int,
        deletes: Column | None = None,
        newness: Column | None = None,
        is_unique: bool = True,
        **facts: Any,
    ) -> None:
        """Upsert `rows`, deleting the keys of those that match the `deletes` condition.

        Rows are ordered by batch ID unless `newness` provides a per-row sequence number. Duplicate
        keys within a batch are only allowed with `newness`, and require `is_unique=False`.
        """

        def merge_parts(df: DataFrame, is_full_compaction: bool) -> DataFrame:
            # Retain tombstones as long as an older row may still exist or arrive late.
            latest_df = self._newest(df)
            return (
                latest_df.filter(~col("_deleted"))
                if is_full_compaction and newness is None
                else latest_df
            )

        changes_df = self._marked(rows, deletes, batch if newness is None else newness)
        self._commit(
            changes_df if is_unique else self._newest(changes_df),
            batch,
            merge_parts,
            **facts,
        )

    def replace(self, rows: DataFrame, batch: int, **facts: Any) -> None:
        """Overwrite the table with `rows`, which must be unique by key."""
        self._replace(self._marked(rows, None, batch), batch, facts)

    def read(
        self, row_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        `row_filter` is applied before deduplication. If it keeps a row, it must also keep all
        newer rows with the same key.
        """
        version = self.dataset.current()
        rows = version.read(*version.parts)
        if row_filter:
            rows = row_filter(rows)
        if self._has_repeats(version):
            rows = self._newest(rows)
        return rows.filter(~col("_deleted")).drop("_deleted", "_newness")

    def _has_repeats(self, version: Version) -> bool:
        return len(version.parts) > 1

    def _marked(
        self, rows: DataFrame, deletes: Column | None, newness: Column | int
    ) -> DataFrame:
        is_deleted = lit(False) if deletes is None else deletes
        return rows.withColumns(
            {"_deleted": is_deleted, "_newness": lit(newness).cast("bigint")}
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        sort_key = struct("_newness", *self._ties)
        return last_per_group(rows, self.keys, sort_key).select(rows.columns)


class VersionTable(UpsertTable):
    """A write-optimized `UpsertTable` for high change volumes where few rows are ever read.

    Batches are written as they arrive, without a shuffle or sort. Versions of a key are merged on
    read, and permanently deduplicated during compaction.
    """

    _sorts_each_batch = False

    def add(self, rows: DataFrame, batch: int, version: Column, **facts: Any) -> None:
        """Upsert any number of rows per key; the highest `version` takes precedence."""
        self.upsert(rows, batch, newness=version, **facts)

    def _has_repeats(self, version: Version) -> bool:
        return True


def _num_parts_to_compact(commit_number: int) -> int:
    num_parts = 0
    while commit_number % _COMPACTION_FAN_IN == 0:
        commit_number //= _COMPACTION_FAN_IN
        num_parts += _COMPACTION_FAN_IN - 1
    return num_parts
