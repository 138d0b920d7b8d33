r"""Read and write text dumps of the source tables.

Dumps use the common database export format: a header line followed by one tab-separated record per
line, with `\N` for null. Backslashes, tabs and line breaks within values are escaped. Records never
span lines, so large files can be split across tasks and a malformed record cannot corrupt the
records after it.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    get,
    is_valid_utf8,
    lit,
    replace,
    size,
    split,
    struct,
    when,
)

from vialflow.functions.text import join_matching_names
from vialflow.sources.schemas import MONEY_TYPE

NULL_MARKER = "\\N"
ZERO_DATE = "0000-00-00"

# Escape sequences for characters that would break a record. Backslashes are escaped by doubling.
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}

# Required formats for these types. A cast alone would accept and silently coerce other strings.
_DATE_PATTERN = r"[+-]?\d{4,}-\d\d-\d\d"
_TYPE_PATTERNS = {
    MONEY_TYPE: r"-?\d+(\.\d\d?)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def write_dump(df: DataFrame, path: str) -> None:
    """Write `df` as a text dump to a new folder, with a header line in every file."""
    formatted_cols = {
        name: _format_value(col(name), dtype) for name, dtype in df.dtypes
    }
    df.withColumns(formatted_cols).write.csv(
        path,
        header=True,
        sep="\t",
        lineSep="\n",
        quote="",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_dump(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    only: Collection[str] | None = None,
) -> DataFrame:
    """Parse a dump file or folder into one row per line.

    Each row has the source `file`, the `raw` line, an `is_header` flag, the typed `record`, and the
    parse error, if any, in `problem`. If `only` is given, all other columns are omitted from the
    record and are neither parsed nor validated.
    """
    column_types = {
        name: dtype for name, dtype in columns.items() if only is None or name in only
    }
    raw_values = {name: get("fields", index) for index, name in enumerate(columns)}
    parsed_values = [
        _parse_value(raw_values[name], dtype).alias(name)
        for name, dtype in column_types.items()
    ]
    is_unparseable = {
        name: col("record")[name].isNull()
        & ~raw_values[name].isin(_null_markers(dtype))
        for name, dtype in column_types.items()
        if dtype != "string"
    }
    parse_error = (
        when(col("is_header"), None)
        .when(~is_valid_utf8("raw"), "not UTF-8")
        .when(size("fields") != len(columns), "wrong number of values")
        .otherwise(concat(lit("unreadable "), join_matching_names(is_unparseable)))
    )
    return (
        spark.read.text(path, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file"),
            col("value").alias("raw"),
            (col("value") == "\t".join(columns)).alias("is_header"),
            split("value", "\t").alias("fields"),
        )
        # Produce the record with a generator to block predicate pushdown, which would otherwise
        # repeat all the parsing in every filter condition on the record.
        .withColumn("record", explode(array(struct(*parsed_values))))
        .select("file", "raw", "is_header", "record", parse_error.alias("problem"))
    )


def collect_unparseable_columns(columns: Collection[str]) -> Column:
    """Return an aggregate over `read_dump` rows listing the `columns` named in any `problem`."""
    error_tokens = split("problem", "[ ,]")
    matched_names = [
        F.max(when(array_contains(error_tokens, name), name)) for name in columns
    ]
    return array_compact(array(*matched_names))


def _null_markers(dtype: str) -> list[str]:
    return [
        NULL_MARKER,
        *{"date": [ZERO_DATE], "timestamp_ntz": [f"{ZERO_DATE} 00:00:00"]}.get(
            dtype, []
        ),
    ]


def _parse_value(text: Column, dtype: str) -> Column:
    """Parse `text` as `dtype`, returning null if it is not a valid value of that type."""
    if dtype == "string":
        return when(text != NULL_MARKER, _unescape(text))
    should_cast = (
        text.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z")
        if dtype in _TYPE_PATTERNS
        else text != NULL_MARKER
    )
    return when(should_cast, text.try_cast(dtype))


def _format_value(value: Column, dtype: str) -> Column:
    if dtype == "string":
        for character, escape in {"\\": "\\\\", **_ESCAPES}.items():
            value = replace(value, lit(character), lit(escape))
    return coalesce(value.cast("string"), lit(NULL_MARKER))


def _unescape(text: Column) -> Column:
    # Replace doubled backslashes with a placeholder first, so the second backslash cannot start an
    # escape sequence. The placeholder contains a literal tab, which cannot occur in a raw field.
    unescape_map = {escape: character for character, escape in _ESCAPES.items()}
    for old, new in {"\\\\": "\\\t", **unescape_map, "\\\t": "\\"}.items():
        text = replace(text, lit(old), lit(new))
    return text
