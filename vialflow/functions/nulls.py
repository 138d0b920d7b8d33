"""Predicates for null handling."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, which makes it safe to negate."""
    return condition.eqNullSafe(True)
