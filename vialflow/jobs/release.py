"""Publish de-identified bookings for analysts."""

import hmac
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from vialflow.functions.clock import age_band, month_start, resolve_date
from vialflow.functions.nulls import all_not_null
from vialflow.functions.text import non_empty
from vialflow.operators.skew import find_skewed_keys, salted_join
from vialflow.plans import links
from vialflow.plans.bookings import PATIENT_KEY, all_test_rows, unique_bookings
from vialflow.sinks.dataset import publish_table
from vialflow.sources.tables import Source, Tables, open_tables
from vialflow.storage import materialize, transient_results

_DEMOGRAPHIC_COLUMNS = ["gender", "age_band"]
_QUASI_IDENTIFIERS = ["city_id", *_DEMOGRAPHIC_COLUMNS]
_MIN_SECRET_BYTES = 16


@dataclass(frozen=True)
class Secret:
    """The HMAC key used for pseudonymization. The key is omitted from the `repr`."""

    key: bytes = field(repr=False)

    def __post_init__(self):
        if len(self.key) < _MIN_SECRET_BYTES:
            raise ValueError(f"a secret has at least {_MIN_SECRET_BYTES} bytes")

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Read an entire file as the key, which keeps the secret off the command line."""
        return cls(Path(path).read_bytes())


def release_bookings(
    spark: SparkSession,
    source: Source,
    target: str,
    secret: Secret,
    run_date: date | None = None,
    least_patients: int = 5,
) -> DataFrame:
    """Publish every booking with its patient pseudonymized and rare quasi-identifiers suppressed.

    `patient_token` is the HMAC-SHA256 of the patient's ids keyed with `secret`, which is passed as
    a file on the command line. Tokens are stable across releases and cannot be traced to a patient
    without the secret, which never appears in a query plan, log or output file.

    The quasi-identifiers are gender, ten-year age band and the city of the latest booking. If fewer
    than `least_patients` share all three, the city is suppressed. If fewer than `least_patients` of
    those patients share the other two, all three are suppressed, as they are for a booking without
    a patient. The `withheld` column records the level of suppression.
    """
    tables = open_tables(spark, source)
    run_date = resolve_date(spark, run_date)
    bookings = unique_bookings(tables)
    with transient_results(spark):
        patients_df = materialize(
            _patient_quasi_identifiers(bookings, tables, run_date), "patients"
        )
        deidentified_df = _suppress_rare_groups(patients_df, least_patients)
        deidentified_df = deidentified_df.withColumn(
            "patient_token", _pseudonymize(secret.key)
        )
        enriched_df = links.with_test_lists(bookings, all_test_rows(tables), tables)
        release_df = salted_join(
            links.with_channel(enriched_df, tables).drop("city_id"),
            deidentified_df,
            PATIENT_KEY,
            "left",
            spread_by=["id"],
            large=find_skewed_keys(bookings, PATIENT_KEY),
        ).select(
            "patient_token",
            coalesce("withheld", lit("all")).alias("withheld"),
            *_QUASI_IDENTIFIERS,
            month_start(col("booking_date")).alias("booking_month"),
            "channel",
            "tests",
            "total_paid_amount",
        )
        # Rebalance and sort, or the join's partitioning and row order would reflect patient ids.
        rebalanced_df = release_df.hint("rebalance", *release_df.columns)
        return publish_table(
            rebalanced_df.sortWithinPartitions(release_df.columns), target
        )


def _patient_quasi_identifiers(
    bookings: DataFrame, tables: Tables, run_date: date
) -> DataFrame:
    latest_city = max_by("city_id", struct("booking_date", "id")).alias("city_id")
    patients_df = (
        bookings.filter(all_not_null(*PATIENT_KEY))
        .groupBy(PATIENT_KEY)
        .agg(latest_city)
    )
    key_skew = links.find_booking_key_skew(
        bookings, "customers", "customer_family_members"
    )
    return links.with_patient(patients_df, tables, key_skew).select(
        *PATIENT_KEY,
        "city_id",
        non_empty(lower("patient_gender")).alias("gender"),
        age_band(col("patient_dob"), run_date).alias("age_band"),
    )


def _suppress_rare_groups(patients_df: DataFrame, min_group_size: int) -> DataFrame:
    """Suppress the quasi-identifiers of groups with fewer than `min_group_size` patients.

    The window runs over group counts, so each gender and age band has only one row per city.
    """
    group_size = col("count")
    pooled_size = F.sum(when(group_size < min_group_size, group_size)).over(
        Window.partitionBy(_DEMOGRAPHIC_COLUMNS)
    )
    withheld = (
        when(group_size >= min_group_size, "none")
        .when(pooled_size >= min_group_size, "city")
        .otherwise("all")
    )
    # Use a struct as the join key for null-safe equality.
    join_key = struct(*_QUASI_IDENTIFIERS).alias("traits")
    groups_df = (
        patients_df.groupBy(_QUASI_IDENTIFIERS)
        .count()
        .select(join_key, withheld.alias("withheld"))
    )
    joined_df = salted_join(
        patients_df.select("*", join_key), groups_df, ["traits"], spread_by=PATIENT_KEY
    )
    return joined_df.select(
        *PATIENT_KEY,
        "withheld",
        when(col("withheld") == "none", col("city_id")).alias("city_id"),
        *[
            when(col("withheld") != "all", col(column)).alias(column)
            for column in _DEMOGRAPHIC_COLUMNS
        ],
    )


def _pseudonymize(key: bytes) -> Column:
    """HMAC the patient ids in a UDF; as a built-in's literal, `key` would appear in query plans."""

    @arrow_udf("string")
    def pseudonym(patient_ids: pa.Array) -> pa.Array:
        messages = patient_ids.cast(pa.binary()).to_pylist()
        return pa.array(
            [hmac.digest(key, message, "sha256").hex() for message in messages],
            pa.string(),
        )

    return pseudonym(concat_ws("/", *PATIENT_KEY))
