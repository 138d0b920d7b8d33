"""Distinguish missing Parquet columns from null values using only Spark's built-in reader.

Spark fills a column that is missing from a Parquet file with its existence default. Setting that
default to a sentinel lets the reading task detect such files on any storage backend, without
running Python. Unlike a footer check, this reads every declared column and leaves type validation
to the reader, which rejects types it cannot convert.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    input_file_name,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from vialflow.sources.schemas import DECLARED_SCHEMAS, MONEY_TYPE, to_ddl

# Must be enabled: the non-vectorized reader also replaces nulls with the default.
_VECTORIZED_SETTING = "spark.sql.parquet.enableVectorizedReader"

# One sentinel per declared type, not expected in source data. A real match would also fail the read.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "string": "'\uffffabsent\uffff'",
    "date": "DATE '9876-05-04'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
    MONEY_TYPE: "-9876543210.98",
}


def build_sentinel_schema(table: str) -> StructType:
    """Return the declared schema with sentinel defaults, for use with `fail_on_missing_columns`."""
    schema = StructType.fromDDL(to_ddl(DECLARED_SCHEMAS[table]))
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[
                DECLARED_SCHEMAS[table][field.name]
            ]
        }
    return schema


def fail_on_missing_columns(df: DataFrame, table: str) -> DataFrame:
    """Add a lazy check that fails if a file is missing columns, reporting the file and columns."""
    if df.sparkSession.conf.get(_VECTORIZED_SETTING).lower() != "true":
        raise RuntimeError(
            f"checking new files in this store needs {_VECTORIZED_SETTING}"
        )
    columns = DECLARED_SCHEMAS[table]
    missing_columns = concat_ws(
        ", ",
        *[
            when(col(name) == expr(_MISSING_COLUMN_SENTINELS[dtype]), f"{table}.{name}")
            for name, dtype in columns.items()
        ],
    )
    # `input_file_name` is nondeterministic, so later filters cannot be pushed below this check.
    message = format_string(
        "the source lacks %s in %s", missing_columns, input_file_name()
    )
    validated_df = df.filter(
        when(missing_columns != "", raise_error(message)).otherwise(True)
    )
    return validated_df.select([col(name).alias(name, metadata={}) for name in columns])
