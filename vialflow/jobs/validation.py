"""Quarantine bookings that would produce blank or incorrect values in the report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vialflow.functions import rules
from vialflow.functions.clock import DAY_SECONDS
from vialflow.functions.nulls import all_not_null, is_true
from vialflow.functions.text import join_matching_names
from vialflow.plans.bookings import BOOKING_KEY, PATIENT_KEY, all_bookings
from vialflow.sinks.dataset import Dataset
from vialflow.sources.tables import Source, open_tables

VALID = "valid"
QUARANTINE = "quarantine"


def failed_rules() -> Column:
    """Return the comma-separated names of the rules a booking fails, or null if all pass."""
    amount_columns = ["total_actual_amount", "discount_amount", "total_paid_amount"]
    return join_matching_names(
        {
            "no_date": ~all_not_null("booking_date"),
            "bad_time": ~is_true(col("booking_time").between(0, DAY_SECONDS - 1)),
            "no_patient": ~all_not_null(*PATIENT_KEY),
            "bad_type": rules.customer_type().isNull(),
            "bad_stage": rules.booking_stage().isNull(),
            "no_amount": ~all_not_null(*amount_columns),
            "negative_mrp": rules.lab_mrp() < 0,
            "negative_paid": col("total_paid_amount") < 0,
        }
    )


def validate_bookings(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Write each booking, with all its columns, to the `valid` or `quarantine` part of `target`.

    Returns each row's validation result, read back from the two parts.
    """
    tables = open_tables(spark, source)
    dataset = Dataset(spark, target)
    is_valid = col("failed_rules").isNull()
    validated_df = (
        all_bookings(tables)
        .withColumn("failed_rules", failed_rules())
        .withColumn("outcome", when(is_valid, VALID).otherwise(QUARANTINE))
    )
    with dataset.publish() as draft:
        draft.write_split(validated_df, by="outcome", always=[VALID, QUARANTINE])
    published_df = dataset.current().read(VALID, QUARANTINE)
    return published_df.select(*BOOKING_KEY, is_valid.alias("is_valid"), "failed_rules")
