"""Format column values as cell text for published sheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    substring_index,
    when,
)
from pyspark.sql.types import DateType, StructField, TimestampNTZType, TimestampType

from vialflow.functions.clock import DAY_SECONDS, time_parts
from vialflow.functions.numbers import floor_div
from vialflow.functions.text import zero_pad


def format_timestamp(timestamp: Column) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`. Fractional seconds are truncated, not rounded."""
    return substring_index(timestamp.cast("string"), ".", 1)


def format_date(day: Column) -> Column:
    """Format as `yyyy-MM-dd`."""
    return day.cast("string")


def format_duration(seconds: Column) -> Column:
    """Format seconds as `2:30:00`, `1 day, 1:00:00` or, for -30 minutes, `-1 day, 23:30:00`."""
    days = floor_div(seconds, DAY_SECONDS)
    remainder = pmod(seconds, lit(DAY_SECONDS))
    unit = when(F.abs(days) == 1, " day, ").otherwise(" days, ")
    days_prefix = when(days == 0, "").otherwise(concat(days.cast("string"), unit))
    hour, minute = time_parts(remainder)
    time = concat_ws(
        ":", hour.cast("string"), zero_pad(minute), zero_pad(remainder % 60)
    )
    return concat(days_prefix, time)


def null_to_empty(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(""))


def format_cell(field: StructField, is_duration: bool = False) -> Column:
    """Format a column as cell text according to its data type. Nulls become empty strings."""
    value = col(field.name)
    if is_duration:
        value = format_duration(value)
    elif isinstance(field.dataType, TimestampNTZType | TimestampType):
        value = format_timestamp(value)
    elif isinstance(field.dataType, DateType):
        value = format_date(value)
    return null_to_empty(value)
