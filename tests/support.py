"""Test helpers for building small source tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vialflow.operators.skew import GROUP_ROWS_SETTING
from vialflow.sources.schemas import DECLARED_SCHEMAS, MONEY_TYPE, TABLE_SCHEMAS
from vialflow.statements import expand_statements

# Settings that give small tables the same query plans as very large ones.
LARGE_SCALE_CONF = {
    GROUP_ROWS_SETTING: 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    # Restore Spark's defaults, because jobs must not depend on the library's session config.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.unionOutputPartitioning": True,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(12, 2),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY_TYPE: Decimal,
}


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write a source table as Parquet. Missing columns are null; dates and money may be strings."""
    rows, schema = list(rows), DECLARED_SCHEMAS[name]
    assert all(row.keys() <= schema.keys() for row in rows)

    def parse_value(value, dtype):
        return (
            _STRING_PARSERS[dtype](str(value))
            if dtype in _STRING_PARSERS and value is not None
            else value
        )

    arrays = {
        column: pa.array(
            [parse_value(row.get(column), dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for column, dtype in schema.items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to `folder` and return its path. Omitted tables are empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_change_record(
    change_id: int, booking_id: int, op: str, changed_at: str, **values
) -> dict:
    timestamps = {"changed_at": changed_at, "published_at": changed_at}
    return {"change_id": change_id, "id": booking_id, "op": op, **timestamps, **values}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in `folder` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def select(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the tables in `folder`, expanding `${name}` statement references."""
    with connect_duckdb(folder) as connection:
        return connection.sql(expand_statements(sql)).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""

    def sort_key(row):
        return [(value is not None, 0 if value is None else value) for value in row]

    def values_equal(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9) if both_floats else a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(expand_statements(sql))
        assert df.columns == expected.columns
        assert_same_rows(collect_rows(df), expected.fetchall())


def format_column_types(df: DataFrame) -> str:
    return " ".join(dtype for _, dtype in df.dtypes)


def get_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute `df` and return the column names and row count of each shuffle."""
    return [
        (
            set(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in _find_executed_nodes(df, "ShuffleExchangeExec")
    ]


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def get_scan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute `df` and return a metric, such as `numFiles` or `numOutputRows`, per file scan."""
    return [
        node.metrics().apply(metric).value()
        for node in _find_executed_nodes(df, "FileSourceScanExec")
    ]


def _find_executed_nodes(df: DataFrame, node_type: str) -> list:
    def walk(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from walk(node.plan())
        elif class_name == node_type:
            yield node
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )
