"""Load text dumps into typed tables, counting every record as loaded or rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, lit, size, when

from vialflow.concurrency import run_concurrently
from vialflow.functions.numbers import or_zero
from vialflow.operators.joins import union_all
from vialflow.operators.profile import profile_columns
from vialflow.sinks.dataset import Dataset, Draft
from vialflow.sources.dumps import read_dump, collect_unparseable_columns
from vialflow.sources.schemas import REPORT_TABLES, TABLE_SCHEMAS, SchemaMismatchError
from vialflow.storage import Folder

_REJECTED_COLUMNS = "table_name string, file string, problem string, raw string"


def load_dumps(
    spark: SparkSession, dumps: str, target: str, names: Sequence[str] = REPORT_TABLES
) -> dict[str, dict[str, int]]:
    """Load each table's `<name>.tsv` from `dumps` and publish the tables atomically to `target`.

    The tables replace any previous load, and any job can use `target` as its source. If a value
    cannot be parsed, its entire record is quarantined. A file without the expected header raises
    `SchemaMismatchError`, and nothing is published.

    Returns the `loaded` and `rejected` record counts for each table.
    """
    with Dataset(spark, target).publish() as draft:
        draft.facts["tables"] = run_concurrently(
            spark,
            names,
            lambda name: _load_table(spark, f"{dumps}/{name}.tsv", name, draft),
        )
    return draft.facts["tables"]


def _load_table(
    spark: SparkSession, path: str, name: str, draft: Draft
) -> dict[str, int]:
    """Write one table, detecting headers and unparseable columns in the same pass.

    The dump is reread only if it has rejected records, and then only those columns are parsed.
    """
    is_header = col("is_header")
    is_rejected = col("problem").isNotNull()
    observation = Observation()
    observed_df = read_dump(spark, path, TABLE_SCHEMAS[name]).observe(
        observation,
        size(collect_set(when(is_header, col("file")))).alias("headed_files"),
        count_if(is_rejected).alias("rejected"),
        collect_unparseable_columns(TABLE_SCHEMAS[name]).alias("unreadable"),
    )
    loaded_count = draft.write(
        name, observed_df.filter(~is_header & ~is_rejected).select("record.*")
    )
    if observation.get["headed_files"] < max(Folder(spark, path).count(), 1):
        raise SchemaMismatchError(
            f"a file of {path} does not have the header of {name}"
        )

    if observation.get["rejected"]:
        lines_df = read_dump(
            spark, path, TABLE_SCHEMAS[name], only=observation.get["unreadable"]
        )
        rejected_df = lines_df.filter(is_rejected).withColumn("table_name", lit(name))
        draft.write(
            f"rejected/{name}",
            rejected_df.select("table_name", "file", "problem", "raw"),
        )
    return {"loaded": loaded_count, "rejected": observation.get["rejected"]}


def rejected_records(spark: SparkSession, target: str) -> DataFrame:
    """Return the records quarantined by the last load, with their raw text and rejection reason."""
    version = Dataset(spark, target).current()
    parts = version.named("rejected")
    return (
        version.read(*parts) if parts else spark.createDataFrame([], _REJECTED_COLUMNS)
    )


def load_summary(spark: SparkSession, target: str) -> DataFrame:
    """Return null and distinct counts per column of the last load, with its table's row counts."""
    version = Dataset(spark, target).current()
    table_counts = version.facts["tables"]
    columns_df = spark.createDataFrame(
        [
            (name, column, counts["loaded"], counts["rejected"])
            for name, counts in table_counts.items()
            for column in TABLE_SCHEMAS[name]
        ],
        "table_name string, column_name string, rows_loaded bigint, rows_rejected bigint",
    )
    profiles_df = union_all(
        profile_columns(version.read(name)).withColumn("table_name", lit(name))
        for name in table_counts
    )
    return columns_df.join(profiles_df, ["table_name", "column_name"], "left").select(
        *columns_df.columns,
        or_zero("null_cells").alias("null_values"),
        or_zero("distinct_values").alias("distinct_values"),
    )
