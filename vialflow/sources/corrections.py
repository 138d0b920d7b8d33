"""Apply change data capture (CDC) feeds to the source tables.

A `<table>_corrections` feed has the table's columns plus `version` and `op`. For each key, the
highest version wins regardless of arrival order: `delete` removes the row and any other op upserts
it. Deletes win version ties. Test rows and promo codes have no primary key, so a change to them
applies to all rows with matching values. Live bookings use `booking_changes` instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, isnotnull, struct, to_json

from vialflow.functions.nulls import is_true
from vialflow.sinks.batch_tables import VersionTable
from vialflow.sources.schemas import REPORT_TABLES, TABLE_SCHEMAS
from vialflow.sources.tables import Tables
from vialflow.storage import materialize

RowFilter = Callable[[DataFrame], DataFrame]

# Changes to all tables share one schema. Columns with the same name have the same type everywhere.
_COLUMN_TYPES = {
    column: dtype
    for name in REPORT_TABLES
    for column, dtype in TABLE_SCHEMAS[name].items()
}


def get_key_columns(table: str) -> list[str]:
    """Return the key columns used to match a change to the table's rows."""
    return [
        column for column in ("kind", "id") if column in TABLE_SCHEMAS[table]
    ] or list(TABLE_SCHEMAS[table])


def to_change_records(
    feed_df: DataFrame, table: str, version: str = "version"
) -> DataFrame:
    """Convert a table's feed to the `ChangeLog` schema. Deletes have null non-key columns."""
    is_delete = is_true(col("op") == "delete")
    key_cols = get_key_columns(table)
    column_exprs = {
        name: f"CAST(NULL AS {dtype})" for name, dtype in _COLUMN_TYPES.items()
    }
    for name in TABLE_SCHEMAS[table]:
        column_exprs[name] = name if name in key_cols else f"IF(deletes, NULL, {name})"
    return feed_df.withColumns(
        {"deletes": is_delete, "key": _serialize_key(table)}
    ).selectExpr(
        f"'{table}' AS table_name",
        "key",
        f"{version} AS version",
        "deletes",
        *[f"{expr} AS {name}" for name, expr in column_exprs.items()],
    )


class ChangeLog:
    """Tracks the latest change for each key. Each batch writes only its own changes."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionTable(
            spark,
            root,
            ["table_name", "key"],
            ["table_name", "id", "booking_id"],
            ties=["deletes"],
        )

    def tables(self) -> list[str]:
        """Return the names of the tables with recorded changes."""
        return self._table.dataset.current().facts.get("tables", [])

    def record(
        self, changes_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, list[str]]:
        """Write a batch of `to_change_records` rows idempotently, in a single pass.

        Returns the stored rows, possibly compacted with earlier batches, and the names of the
        tables changed by this batch.
        """
        observation = Observation()
        previous_tables = self.tables()
        observed_df = changes_df.observe(
            observation, collect_set("table_name").alias("tables")
        )

        def get_changed_tables() -> list[str]:
            return sorted({*previous_tables, *observation.get["tables"]})

        self._table.add(
            observed_df, batch_id, col("version"), tables=get_changed_tables
        )
        return self._table.last_part(), observation.get["tables"]

    def read(self, table: str, row_filter: RowFilter) -> DataFrame:
        """Return the latest state of a table's changed rows, with `key` and the `deletes` flag."""
        return self._table.read(lambda df: row_filter(_filter_table_changes(table, df)))

    def keys(self, table: str, row_filter: RowFilter) -> DataFrame:
        """Return the `key` column of `read`. Within one query plan, both share a scan of the log."""
        return self.read(table, row_filter).select("key")


class CorrectedTables(Tables):
    """Snapshot tables merged with a change log on read. The snapshot is never rewritten.

    With `stored`, a changed table that is read in full is materialized once. This suits small
    tables, which Spark can then broadcast based on their actual size. Filtered reads are not
    materialized, so they stay in the caller's query plan and share its filter.
    """

    def __init__(self, snapshot: Tables, change_log: ChangeLog, stored: bool = False):
        super().__init__(snapshot.spark)
        self._stored = stored
        self._copied = snapshot
        self._log = change_log
        self._changed = change_log.tables()

    def narrowed(self, name: str, row_filter: RowFilter) -> DataFrame:
        snapshot_df = self._copied.narrowed(name, row_filter)
        if name not in self._changed:
            return snapshot_df
        changes_df = self._log.read(name, row_filter)
        keys_df = self._log.keys(name, row_filter)
        unchanged_df = snapshot_df.join(
            keys_df, _serialize_key(name) == col("key"), "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter(~col("deletes")).select(*TABLE_SCHEMAS[name])
        )

    def _read(self, name: str) -> DataFrame:
        corrected_df = self.narrowed(name, lambda df: df)
        return (
            materialize(corrected_df, name)
            if self._stored and name in self._changed
            else corrected_df
        )


def _filter_table_changes(table: str, changes_df: DataFrame) -> DataFrame:
    unrelated_cols = _COLUMN_TYPES.keys() - TABLE_SCHEMAS[table].keys()
    # Keys are never null, but joins infer this predicate and Spark only reuses identical scans.
    return changes_df.filter((col("table_name") == table) & isnotnull("key")).drop(
        *unrelated_cols
    )


def _serialize_key(table: str) -> Column:
    return to_json(struct(*get_key_columns(table)))
