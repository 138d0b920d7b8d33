"""Exact arithmetic on integers and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when

MONEY_TOTAL = "decimal(22,2)"


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Spark's `/` would cast them to double."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return truncating_div(dividend - pmod(dividend, lit(divisor)), divisor)


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return or_zero(F.sum(when(condition, col(column))))


def money_total(amount: Column | str) -> Column:
    """Sum a monetary amount exactly, returning 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(22,0)") / 100).cast(MONEY_TOTAL)
