"""Joins that enrich bookings with columns from related tables.

Unless stated otherwise, every input row is kept: a null or dangling foreign key gives null columns.
Joins to the large dimensions are salted. Passing their skewed keys as `hot`, computed from the
bookings by `find_booking_key_skew`, avoids evaluating `rows` twice when it comes from earlier
joins. `tasks` sets a join's partition count when the session's shuffle partitions are too few.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    isnull,
    lag,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vialflow.functions import rules
from vialflow.functions.text import join_distinct, full_name
from vialflow.operators.joins import lookup_join
from vialflow.operators.skew import (
    SkewedKeys,
    deduplicate_large_groups,
    find_skewed_foreign_keys,
    repartition_if_needed,
    salted_fan_out,
    salted_lookup_join,
    estimate_num_partitions,
)
from vialflow.plans.bookings import BOOKING_KEY, all_test_rows
from vialflow.sources.schemas import LARGE_DIMENSIONS
from vialflow.sources.tables import Tables

# Maps each large dimension table to its skewed join keys.
SkewedKeysByTable = Mapping[str, SkewedKeys]

# Approximate number of test rows or key-only rows that use as much memory as one report row.
_NARROW_ROWS = 4


def _NARROW_ROWS_FACTOR(table_name: str) -> Column:
    """Return the foreign key that joins a booking to the given large dimension table."""
    is_relative = table_name == "customer_family_members"
    return rules.relative_id() if is_relative else col(LARGE_DIMENSIONS[table_name])


def find_booking_key_skew(bookings: DataFrame, *table_names: str) -> SkewedKeysByTable:
    """Find skewed foreign keys to the given large dimensions (default: all) in a single pass."""
    return find_skewed_foreign_keys(
        bookings,
        {name: _NARROW_ROWS_FACTOR(name) for name in table_names or LARGE_DIMENSIONS},
    )


def with_city(rows: DataFrame, tables: Tables) -> DataFrame:
    return lookup_join(rows, "city_id", tables.lookup("cities"), {"city_name": "name"})


def with_lab(rows: DataFrame, tables: Tables) -> DataFrame:
    return lookup_join(rows, "lab_id", tables.lookup("labs"), {"lab_name": "name"})


def with_lab_branch(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the `branch_known` flag. The branch table has no columns other than its id."""
    joined_df = lookup_join(
        rows, "lab_branch_id", tables.lookup("labs_branches"), {"branch_known": "id"}
    )
    return joined_df.withColumn("branch_known", col("branch_known").isNotNull())


def with_phlebo(rows: DataFrame, tables: Tables) -> DataFrame:
    return lookup_join(
        rows, "phlebo_id", tables.lookup("phlebos"), {"phlebo_name": full_name()}
    )


def with_creator(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add `created_by_name`, the staff name for `booking_by_id`, regardless of `booking_by`."""
    staff_df = tables.lookup("manages")
    return lookup_join(
        rows, "booking_by_id", staff_df, {"created_by_name": full_name()}
    )


def with_address(
    rows: DataFrame,
    tables: Tables,
    hot: SkewedKeysByTable | None = None,
    tasks: int | None = None,
) -> DataFrame:
    columns = {"pincode": "pincode", "complete_address": "complete_address"}
    return _join_large_dimension(
        rows, tables, "customer_addresses", columns, hot, tasks
    )


def with_customer(
    rows: DataFrame,
    tables: Tables,
    hot: SkewedKeysByTable | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add the account's `mobile_number`, `holder_name`, `holder_gender` and `holder_dob`."""
    columns = {"mobile_number": "mobile_number", **_person_columns("holder")}
    return _join_large_dimension(rows, tables, "customers", columns, hot, tasks)


def with_relative(
    rows: DataFrame,
    tables: Tables,
    hot: SkewedKeysByTable | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add `relative_name`, `relative_gender` and `relative_dob`, regardless of the account."""
    return _join_large_dimension(
        rows, tables, "customer_family_members", _person_columns("relative"), hot, tasks
    )


def with_patient(
    rows: DataFrame,
    tables: Tables,
    hot: SkewedKeysByTable | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add `patient_name`, `patient_gender`, `patient_dob` and the account's `mobile_number`."""
    attributes = ("name", "gender", "dob")
    patient_cols = {
        f"patient_{attr}": rules.patient_attribute(
            col(f"holder_{attr}"), col(f"relative_{attr}")
        )
        for attr in attributes
    }
    hot = hot or find_booking_key_skew(rows, "customers", "customer_family_members")
    # Join relatives first: most bookings have none, so this adds the least data to the next join.
    joined_df = with_customer(
        with_relative(rows, tables, hot, tasks), tables, hot, tasks
    )
    temp_cols = [
        f"{role}_{attr}" for role in ("holder", "relative") for attr in attributes
    ]
    return joined_df.withColumns(patient_cols).drop(*temp_cols)


def with_promo_category(
    rows: DataFrame, tables: Tables, code: str = "promocode"
) -> DataFrame:
    """Add `category_id` by case-insensitive code, using the smallest if a code has several."""
    codes_df = (
        tables["promocodes"]
        .groupBy(lower("promocode").alias("code"))
        .agg(F.min("promocode_category").alias("category_id"))
    )
    return lookup_join(
        rows, lower(code), codes_df, {"category_id": "category_id"}, key="code"
    )


def with_category_name(rows: DataFrame, tables: Tables) -> DataFrame:
    categories_df = tables.lookup("promocode_categories")
    return lookup_join(rows, "category_id", categories_df, {"category_name": "name"})


def with_channel(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the marketing `channel` and the `category_id` and `category_name` it is derived from."""
    categorised_df = with_category_name(with_promo_category(rows, tables), tables)
    return categorised_df.withColumn("channel", rules.channel())


def with_test_rows(bookings: DataFrame, tables: Tables) -> DataFrame:
    """Left join each booking to its source's test rows, giving one row per `test_id` or a null."""
    return salted_fan_out(
        bookings, all_test_rows(tables).filter("id IS NOT NULL"), BOOKING_KEY
    )


def with_lab_test(rows: DataFrame, tables: Tables) -> DataFrame:
    columns = {
        "title": "title",
        "lab_type": "type",
        "test_and_package_id": "test_and_package_id",
    }
    return lookup_join(rows, "test_id", tables["lab_tests"], columns)


def with_master(rows: DataFrame, tables: Tables) -> DataFrame:
    columns = {"master_id": "id", "master_name": "name", "master_type": "type"}
    return lookup_join(
        rows, "test_and_package_id", tables["tests_and_packages_masters"], columns
    )


def with_test_details(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add `master_id`, and the `test_name` and `test_type` shown in the report."""
    return with_master(with_lab_test(rows, tables), tables).select(
        *rows.columns,
        "master_id",
        rules.booked_test_name().alias("test_name"),
        rules.booked_test_type().alias("test_type"),
    )


def listed_tests() -> list[Column]:
    """Return the `tests` and `tests_type` aggregates: a group's distinct test names and types.

    The sets are partially aggregated before the shuffle and are bounded by the catalogue size,
    regardless of how many test rows a booking has.
    """
    return [
        join_distinct(collect_set("test_name")).alias("tests"),
        join_distinct(collect_set("test_type")).alias("tests_type"),
    ]


def with_test_lists(
    bookings: DataFrame, test_rows: DataFrame, tables: Tables, tasks: int | None = None
) -> DataFrame:
    """Add `tests` and `tests_type`. Only the narrow test rows are aggregated, not the bookings.

    If `tasks` is set, tests are shuffled as ids and their names are looked up after partitioning
    by booking key.
    """
    if tasks:
        test_rows = deduplicate_large_groups(test_rows, BOOKING_KEY, tasks)
    test_details_df = with_test_details(
        repartition_if_needed(test_rows, BOOKING_KEY, tasks), tables
    )
    # Spark optimizes this second shuffle away unless the catalogue was too large to broadcast.
    test_lists_df = (
        repartition_if_needed(test_details_df, BOOKING_KEY, tasks)
        .groupBy(*BOOKING_KEY)
        .agg(*listed_tests())
    )
    return repartition_if_needed(bookings, BOOKING_KEY, tasks).join(
        test_lists_df, BOOKING_KEY, "left"
    )


def with_large_dimensions(
    bookings: DataFrame, test_rows: DataFrame, tables: Tables, hot: SkewedKeysByTable
) -> DataFrame:
    """Apply `with_test_lists`, `with_patient` and `with_address`, shuffling the bookings once.

    Only the key columns go through the dimension joins. The result is joined back to the bookings
    on the same key as the test lists. Partition counts scale with the row count to avoid spills.
    `bookings` and `test_rows` are scanned several times and should come directly from files.
    """
    num_rows = max(bookings.count(), test_rows.count() // _NARROW_ROWS)
    tasks = estimate_num_partitions(tables.spark, num_rows)
    lookup_tasks = estimate_num_partitions(tables.spark, num_rows // _NARROW_ROWS)
    fk_cols = list(LARGE_DIMENSIONS.values())
    # Bookings with a null id get a surrogate id, and an empty source so that no test rows match.
    keyed_df = bookings.withColumn(
        "_source", when(isnull("id"), col("source"))
    ).withColumns(
        {
            "source": when(isnull("_source"), col("source")).otherwise(""),
            "id": coalesce("id", xxhash64(*fk_cols)),
        }
    )
    original_key_cols = {
        "source": coalesce("_source", "source"),
        "id": when(isnull("_source"), col("id")),
    }
    keys_df = keyed_df.select(*BOOKING_KEY, *fk_cols)
    lookup_df = with_address(
        with_patient(keys_df, tables, hot, lookup_tasks), tables, hot, lookup_tasks
    )
    lookup_df = repartition_if_needed(lookup_df, BOOKING_KEY, tasks)
    lookup_df = lookup_df.withColumn("_links", struct(*fk_cols)).drop(*fk_cols)

    # Deduplicate so that bookings sharing a key each match only the row for their own foreign keys.
    previous_fks = lag("_links").over(
        Window.partitionBy(*BOOKING_KEY).orderBy("_links")
    )
    lookup_df = lookup_df.withColumn(
        "_repeats", previous_fks.eqNullSafe(col("_links"))
    ).filter("NOT _repeats")
    key_aliases = {key: f"_found_{key}" for key in BOOKING_KEY}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    # A plain equality would become part of the join key and trigger a second shuffle.
    fk_condition = array_contains(array(struct(*fk_cols)), col("_links"))
    return (
        with_test_lists(keyed_df, test_rows, tables, tasks)
        .join(
            lookup_df.withColumnsRenamed(key_aliases),
            [*key_conditions, fk_condition],
            "left",
        )
        .withColumns(original_key_cols)
        .drop("_source", "_links", "_repeats", *key_aliases.values())
    )


def with_masters(
    bookings: DataFrame, tables: Tables, listed_only: bool = False
) -> DataFrame:
    """Keep the bookings whose tests reference a catalogue entry, and add those ids as `masters`.

    The array is sorted and distinct, so it is bounded by the catalogue size. `listed_only` excludes
    ids that are missing from the catalogue.
    """
    tests_df = with_lab_test(all_test_rows(tables), tables)
    master_id_col = "master_id" if listed_only else "test_and_package_id"
    masters_df = (
        (with_master(tests_df, tables) if listed_only else tests_df)
        .filter(col(master_id_col).isNotNull())
        .groupBy(*BOOKING_KEY)
        .agg(sort_array(collect_set(master_id_col)).alias("masters"))
    )
    return bookings.join(masters_df, BOOKING_KEY)


def _join_large_dimension(
    rows: DataFrame,
    tables: Tables,
    table_name: str,
    columns: Mapping[str, Column | str],
    hot: SkewedKeysByTable | None,
    tasks: int | None,
) -> DataFrame:
    # Inputs without a booking id are narrow aggregates, so derive the salt from all their columns.
    salt_cols = ["id"] if "id" in rows.columns else rows.columns
    skewed_keys = hot[table_name] if hot else None
    return salted_lookup_join(
        rows,
        _NARROW_ROWS_FACTOR(table_name),
        tables[table_name],
        columns,
        spread_by=salt_cols,
        large=skewed_keys,
        tasks=tasks,
    )


def _person_columns(role: str) -> dict[str, Column | str]:
    return {
        f"{role}_name": full_name(),
        f"{role}_gender": "gender",
        f"{role}_dob": "dob",
    }
