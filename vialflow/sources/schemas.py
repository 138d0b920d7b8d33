"""Declared schemas for all source tables. No reader relies on schema inference."""

from collections.abc import Iterable, Mapping, Sequence

MONEY_TYPE = "decimal(12,2)"

BOOKING_SCHEMA = {
    "id": "bigint",
    "booking_date": "date",
    # Seconds after midnight. The source treats it as a duration, so it may fall outside 0-24 hours.
    "booking_time": "bigint",
    "created_at": "timestamp_ntz",
    "customer_id": "bigint",
    "family_member_id": "bigint",
    "address_id": "bigint",
    "city_id": "bigint",
    "lab_id": "bigint",
    "lab_branch_id": "bigint",
    "phlebo_id": "bigint",
    "booking_by": "string",
    "booking_by_id": "bigint",
    "booking_admin_type": "int",
    "booking_tracking_id": "int",
    "status": "string",
    "booking_status": "string",
    "promocode": "string",
    "booking_note": "string",
    "total_admin_commission": MONEY_TYPE,
    "fixed_admin_commission": MONEY_TYPE,
    "total_actual_amount": MONEY_TYPE,
    "discount_amount": MONEY_TYPE,
    "promocode_discount_amount": MONEY_TYPE,
    "redeem_coin": MONEY_TYPE,
    "total_paid_amount": MONEY_TYPE,
}
BOOKING_CHANGE_SCHEMA = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
    "published_at": "timestamp_ntz",
    **BOOKING_SCHEMA,
}
BOOKING_TEST_SCHEMA = {"booking_id": "bigint", "test_id": "bigint"}
ID_NAME_SCHEMA = {"id": "bigint", "name": "string"}
STAFF_SCHEMA = {"id": "bigint", "first_name": "string", "last_name": "string"}
PATIENT_SCHEMA = {**STAFF_SCHEMA, "gender": "string", "dob": "date"}

TABLE_SCHEMAS = {
    "bookings": BOOKING_SCHEMA,
    "history_bookings": BOOKING_SCHEMA,
    "booking_tests": BOOKING_TEST_SCHEMA,
    "history_booking_tests": BOOKING_TEST_SCHEMA,
    "booking_changes": BOOKING_CHANGE_SCHEMA,
    "customers": {**PATIENT_SCHEMA, "mobile_number": "string"},
    "customer_family_members": PATIENT_SCHEMA,
    "customer_addresses": {
        "id": "bigint",
        "pincode": "string",
        "complete_address": "string",
    },
    "lab_tests": {
        "id": "bigint",
        "title": "string",
        "type": "string",
        "test_and_package_id": "bigint",
    },
    "tests_and_packages_masters": {**ID_NAME_SCHEMA, "type": "string"},
    "promocodes": {"promocode": "string", "promocode_category": "bigint"},
    "lookups": {"id": "bigint", "kind": "string", **ID_NAME_SCHEMA, **STAFF_SCHEMA},
}

# The six small booking database tables stored in `lookups`, with `kind` as the discriminator column.
LOOKUP_SCHEMAS = {
    "cities": ID_NAME_SCHEMA,
    "labs": ID_NAME_SCHEMA,
    "labs_branches": {"id": "bigint"},
    "promocode_categories": ID_NAME_SCHEMA,
    "phlebos": STAFF_SCHEMA,
    "manages": STAFF_SCHEMA,
}

# Dimension tables that grow with the business, mapped to their foreign key column in bookings.
LARGE_DIMENSIONS = {
    "customers": "customer_id",
    "customer_family_members": "family_member_id",
    "customer_addresses": "address_id",
}

# Maps each booking test table to its parent booking table.
TEST_ROW_PARENT_TABLES = {
    "booking_tests": "bookings",
    "history_booking_tests": "history_bookings",
}

BOOKING_TABLES = ("bookings", "history_bookings")
REPORT_TABLES = tuple(name for name in TABLE_SCHEMAS if name != "booking_changes")

# The optional correction feed for each report table except `bookings`, which uses `booking_changes`.
CORRECTION_FEEDS = {
    name: f"{name}_corrections" for name in REPORT_TABLES if name != "bookings"
}

DECLARED_SCHEMAS = TABLE_SCHEMAS | {
    feed: {"version": "bigint", "op": "string", **TABLE_SCHEMAS[name]}
    for name, feed in CORRECTION_FEEDS.items()
}


class SchemaMismatchError(ValueError):
    """An input does not match its declared schema or directory layout."""


class IncompleteSourceError(SchemaMismatchError):
    """A source is missing tables or columns (as `table.column`). `file` is one affected file."""

    def __init__(self, missing: Sequence[str], file: str | None = None):
        super().__init__(
            f"the source lacks {', '.join(missing)}" + (f" in {file}" if file else "")
        )
        self.missing = list(missing)


class SourceTypeMismatchError(SchemaMismatchError):
    """Source column types differ from the declared schema. `file` is one affected file."""

    def __init__(self, found: Mapping[str, str], file: str):
        details = ", ".join(
            f"{column} as {data_type}" for column, data_type in found.items()
        )
        super().__init__(f"the source has {details} in {file}")
        self.found = dict(found)


class SkippedFilesError(SchemaMismatchError):
    """A table has files, such as `name`, in a location that Spark would silently skip."""

    def __init__(self, table: str, name: str):
        super().__init__(
            f"{name} of {table} would not be read; a table's files must all lie directly in its"
            " folder, or all in folders named column=value"
        )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format `columns` as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(table: str, found: Iterable[str]) -> None:
    """Raise `IncompleteSourceError` unless `found` has every column declared for `table`."""
    found_columns = {name.lower() for name in found}
    missing = [
        f"{table}.{name}"
        for name in DECLARED_SCHEMAS[table]
        if name not in found_columns
    ]
    if missing:
        raise IncompleteSourceError(missing)
