"""Erase personal data used only by expired bookings, retaining everything needed for reporting."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from vialflow.concurrency import run_concurrently
from vialflow.functions.nulls import is_true
from vialflow.operators.joins import lookup_join, union_all
from vialflow.plans.bookings import HISTORY, all_bookings
from vialflow.plans.links import _NARROW_ROWS_FACTOR
from vialflow.sinks.dataset import Dataset
from vialflow.sources.schemas import LARGE_DIMENSIONS, TABLE_SCHEMAS
from vialflow.sources.tables import Source, Tables, open_tables

# Columns set to null in erased rows, by table.
PERSONAL_COLUMNS = {
    "history_bookings": ["booking_note"],
    **{
        name: [column for column in TABLE_SCHEMAS[name] if column != "id"]
        for name in LARGE_DIMENSIONS
    },
}


def erase_personal_data(
    spark: SparkSession, source: Source, target: str, cutoff: date
) -> dict[str, int]:
    """Copy the archive, customers, relatives and addresses to `target`, nulling out expired data.

    An archived booking dated before `cutoff` is expired, and its note is erased. For a customer,
    relative or address, every column except the id is erased if it is referenced by bookings and
    all of them have expired. No rows are deleted; each gets an `erased` flag. Returns the number of
    erased rows per table.

    Erased values are never written, so no file in `target` contains them. To guarantee this, each
    target is tied to one cutoff: rerunning with it is a no-op, and another needs a new target.
    """
    tables = open_tables(spark, source)
    dataset = Dataset(spark, target)
    current_version = dataset.current()
    if current_version.parts:
        if current_version.facts.get("cutoff") != cutoff.isoformat():
            raise ValueError(
                f"{target} holds values that this cutoff may erase; use a new target"
            )
        return current_version.facts["erased"]

    def write_redacted_table(name: str) -> int:
        redacted_columns = {
            c: when(~col("erased"), col(c)) for c in PERSONAL_COLUMNS[name]
        }
        observation = Observation()
        redacted_df = _with_erased_flag(tables, name, cutoff).withColumns(
            redacted_columns
        )
        draft.write(
            name, redacted_df.observe(observation, count_if("erased").alias("erased"))
        )
        return observation.get["erased"]

    with dataset.publish() as draft:
        draft.facts["cutoff"] = cutoff.isoformat()
        draft.facts["erased"] = run_concurrently(
            spark, PERSONAL_COLUMNS, write_redacted_table
        )
    return draft.facts["erased"]


def erasure_inventory(spark: SparkSession, target: str) -> DataFrame:
    """Return the `erased` flag and the number of non-null values for each row in `target`."""
    version = Dataset(spark, target).current()

    def build_table_inventory(name: str) -> DataFrame:
        non_null_count = sum(
            col(column).isNotNull().cast("int") for column in TABLE_SCHEMAS[name]
        )
        table_name = lit(name).alias("table_name")
        return version.read(name).select(
            table_name, "id", "erased", non_null_count.alias("filled_cells")
        )

    return union_all(map(build_table_inventory, PERSONAL_COLUMNS))


def _with_erased_flag(tables: Tables, name: str, cutoff: date) -> DataFrame:
    """Add the `erased` flag to a table, pre-aggregating bookings by join key to avoid skew."""
    is_before_cutoff = is_true(col("booking_date") < cutoff)
    if name not in LARGE_DIMENSIONS:
        return tables[name].withColumn("erased", is_before_cutoff)
    all_expired = bool_and((col("source") == HISTORY) & is_before_cutoff).alias(
        "erased"
    )
    expiry_df = (
        all_bookings(tables)
        .withColumn("link", _NARROW_ROWS_FACTOR(name))
        .groupBy("link")
        .agg(all_expired)
    )
    joined_df = lookup_join(
        tables[name], "id", expiry_df, {"erased": "erased"}, key="link"
    )
    return joined_df.withColumn("erased", is_true(col("erased")))
