"""Expressions for dates, times of day and visit slots.

Timestamps are local wall-clock times without a time zone. Several Spark timestamp functions convert
through the session time zone, which shifts values that fall in a daylight-saving gap. The
functions here avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    dayofmonth,
    lit,
    lpad,
    month,
    second,
    trunc,
    unix_date,
    when,
    year,
)

from vialflow.functions.numbers import floor_div, truncating_div
from vialflow.functions.text import zero_pad

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
SLOT_MINUTES = 30
SLOT_SECONDS = SLOT_MINUTES * 60


def resolve_date(spark: SparkSession, day: date | None) -> date:
    """Return `day`, defaulting to the current date in the session time zone.

    Jobs call this once and pass the result on, so a run that crosses midnight uses a single date.
    """
    return day or spark.sql("SELECT current_date()").first()[0]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the whole seconds from 1970-01-01 00:00 to a wall-clock timestamp."""
    days = unix_date(timestamp.cast("date")).cast("bigint")
    seconds_of_day = (
        F.hour(timestamp) * HOUR_SECONDS + F.minute(timestamp) * 60 + second(timestamp)
    )
    return days * DAY_SECONDS + seconds_of_day


def month_start(day: Column) -> Column:
    return trunc(day.cast("date"), "month")


def date_shift(day: Column | date, days: int) -> Column:
    return date_add(lit(day), days)


def in_date_window(
    day: Column, start_date: Column | date, days_ahead: int = 1
) -> Column:
    """Check whether `day` is between `start_date` and `days_ahead` days later, inclusive."""
    return day.between(lit(start_date), date_shift(start_date, days_ahead))


def age_years(dob: Column, as_of: Column | date) -> Column:
    """Return the age in completed years, truncated toward zero.

    In non-leap years, a 29 February birthday is reached on 1 March.
    """

    def to_yyyymmdd(day: Column) -> Column:
        return year(day).cast("bigint") * 10000 + month(day) * 100 + dayofmonth(day)

    return truncating_div(to_yyyymmdd(lit(as_of)) - to_yyyymmdd(dob), 10000)


def age_band(dob: Column, as_of: date) -> Column:
    """Return the age rounded down to a multiple of ten, or null if `dob` is after `as_of`."""
    return when(dob <= as_of, truncating_div(age_years(dob, as_of), 10) * 10).cast(
        "int"
    )


def time_parts(seconds: Column) -> tuple[Column, Column]:
    """Split seconds since midnight into hour and minute. The hour can exceed 23."""
    return truncating_div(seconds, HOUR_SECONDS), truncating_div(seconds, 60) % 60


def time_add(seconds: Column, minutes: int) -> Column:
    """Add minutes to a time of day without wrapping at midnight."""
    return seconds + minutes * 60


def minute_bucket(minute: Column, width: int = SLOT_MINUTES) -> Column:
    """Round `minute` down to the start of its bucket. `width` must divide an hour evenly."""
    if width <= 0 or 60 % width:
        raise ValueError(f"buckets of {width} minutes do not divide an hour")
    return truncating_div(minute, width) * width


def slot_number(seconds: Column) -> Column:
    """Return the zero-based index of the half-hour slot containing a time of day."""
    return floor_div(seconds, SLOT_SECONDS)


def slot_label(seconds: Column, width: int = SLOT_MINUTES) -> Column:
    """Return a time's slot label, such as `09:30 - 10:00` or `23:30 - 24:00`; null if negative."""

    def format_boundary(time: Column) -> Column:
        hour, minute = time_parts(time)
        minutes = lpad(minute_bucket(minute, width).cast("string"), 2, "0")
        return concat(zero_pad(hour), lit(":"), minutes)

    label = concat(
        format_boundary(seconds), lit(" - "), format_boundary(time_add(seconds, width))
    )
    return when(seconds >= 0, label)
