"""String expressions for formatting names and lists and for normalizing free text."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)


def zero_pad(number: Column) -> Column:
    """Left-pad a number with zeros to at least two digits. Longer numbers are not truncated."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(2)), "0")


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate first and last name with a space; null if either is null."""
    return concat(first, lit(" "), last)


def non_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string; null if the result is empty."""
    return non_empty(lower(trim(text)))


def distinct_words(text: Column | str) -> Column:
    """Tokenize a string into a sorted array of distinct, lowercase alphanumeric words."""
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)
    return sort_array(array_distinct(words))


def join_distinct(values: Column) -> Column:
    """Deduplicate, sort and comma-join an array of strings; null if the array is empty.

    Sorting and deduplication are case-insensitive. The lexicographically smallest variant is kept.
    """

    def deduplicate_sorted(entries: Column) -> Column:
        unique = F.filter(
            entries, lambda e, i: ~e["key"].eqNullSafe(get(entries, i - 1)["key"])
        )
        return unique["text"]

    keyed = transform(values, lambda v: struct(lower(v).alias("key"), v.alias("text")))
    # Wrapping in a single-element array makes Spark sort once instead of once per filtered entry.
    distinct_values = transform(array(sort_array(keyed)), deduplicate_sorted)[0]
    return when(size(values) > 0, array_join(distinct_values, ", "))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Comma-join the names of the conditions that are true, in order; null if none are."""
    return non_empty(
        concat_ws(",", *[when(cond, name) for name, cond in conditions.items()])
    )


def differing_fields(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Comma-join the sorted names of fields that differ between two structs (null-safe)."""
    return join_matching_names(
        {name: ~left[name].eqNullSafe(right[name]) for name in sorted(fields)}
    )
