"""Referential integrity checks. In the report, a dangling foreign key is just a blank cell."""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    struct,
)

from vialflow.functions import rules
from vialflow.functions.numbers import sum_if
from vialflow.operators.joins import union_all
from vialflow.sources.schemas import (
    BOOKING_TABLES,
    LOOKUP_SCHEMAS,
    TEST_ROW_PARENT_TABLES,
)
from vialflow.sources.tables import Source, Tables, open_tables

# Maps each foreign key column of a booking to the table it references.
_BOOKING_FOREIGN_KEYS = {
    "customer_id": "customers",
    "family_member_id": "customer_family_members",
    "address_id": "customer_addresses",
    "city_id": "cities",
    "lab_id": "labs",
    "lab_branch_id": "labs_branches",
    "phlebo_id": "phlebos",
    "booking_by_id": "manages",
    "promocode": "promocodes",
}


class ForeignKey(NamedTuple):
    table: str
    column: str
    target: str


# All foreign keys that the report joins on.
FOREIGN_KEYS = [
    *[
        ForeignKey(table, *ref)
        for table in BOOKING_TABLES
        for ref in _BOOKING_FOREIGN_KEYS.items()
    ],
    *[
        ForeignKey(table, "booking_id", parent)
        for table, parent in TEST_ROW_PARENT_TABLES.items()
    ],
    *[ForeignKey(table, "test_id", "lab_tests") for table in TEST_ROW_PARENT_TABLES],
    ForeignKey("lab_tests", "test_and_package_id", "tests_and_packages_masters"),
    ForeignKey("promocodes", "promocode_category", "promocode_categories"),
]


def dangling_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the unset, matched and dangling rows for each foreign key that the report joins on."""
    tables = open_tables(spark, source)
    id_targets = {
        name: (tables.lookup(name) if name in LOOKUP_SCHEMAS else tables[name]).select(
            "id"
        )
        for name in sorted({fk.target for fk in FOREIGN_KEYS} - {"promocodes"})
    }
    code_targets = {
        "promocodes": tables["promocodes"]
        .select(_foreign_key_value("promocode"))
        .distinct()
    }
    fk_labels = [
        struct(lit(fk.table).alias("table_name"), lit(fk.column).alias("column_name"))
        for fk in FOREIGN_KEYS
    ]
    is_dangling = col("is_set") & col("matched").isNull()
    coverage_df = (
        union_all(
            [
                _match_foreign_key_values(tables, id_targets),
                _match_foreign_key_values(tables, code_targets),
            ]
        )
        .groupBy("link")
        .agg(
            F.sum("rows").alias("total_rows"),
            sum_if(~col("is_set"), "rows").alias("unset_rows"),
            sum_if(col("matched"), "rows").alias("matched_rows"),
            sum_if(is_dangling, "rows").alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_values"),
        )
    )
    # Left join from the full list so that the foreign keys of empty tables still get a row.
    foreign_keys_df = spark.tvf.posexplode(array(fk_labels)).selectExpr(
        "pos AS link", "col.*"
    )
    return foreign_keys_df.join(coverage_df, "link", "left").drop("link").fillna(0)


def _match_foreign_key_values(
    tables: Tables, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `rows`, `is_set` and `matched` for each value of the foreign keys to `targets`.

    `targets` maps each referenced table to its distinct keys, and `link` is the index into
    `FOREIGN_KEYS`. Each table is scanned once and aggregated before the join, so a frequent value
    is joined only once.
    """
    target_indexes = {
        name: lit(index).alias("target") for index, name in enumerate(targets)
    }
    fk_structs = defaultdict(list)
    for index, (table, column, target) in enumerate(FOREIGN_KEYS):
        if target in targets:
            value = _foreign_key_value(column).alias("value")
            fk_structs[table].append(
                struct(lit(index).alias("link"), target_indexes[target], value)
            )
    target_keys_df = union_all(
        targets[name].toDF("value").select("*", target_indexes[name])
        for name in targets
    )
    return (
        union_all(
            tables[table].select(inline(array(fk_structs[table])))
            for table in fk_structs
        )
        .groupBy("link", "target", "value")
        .agg(count("*").alias("rows"))
        .join(
            target_keys_df.withColumn("matched", lit(True)), ["target", "value"], "left"
        )
        .select("link", "rows", col("value").isNotNull().alias("is_set"), "matched")
    )


def _foreign_key_value(column: str) -> Column:
    """Return the normalized join key for a foreign key column, or null if it is unset."""
    if column == "promocode":
        return lower(column)
    if column == "family_member_id":
        return rules.relative_id()
    return col(column)
