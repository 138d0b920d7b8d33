"""Entity resolution for customer accounts and addresses that were entered separately."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    repeat,
    right,
    size,
    when,
)

from vialflow.functions.numbers import or_zero
from vialflow.functions.text import distinct_words, normalize_text
from vialflow.operators.components import connected_components
from vialflow.operators.joins import lookup_join
from vialflow.operators.set_similarity import find_earlier_similar_sets
from vialflow.operators.skew import with_group_aggregates
from vialflow.plans.bookings import all_bookings
from vialflow.sources.tables import Source, open_tables
from vialflow.storage import materialize

# Placeholder values entered when the real date of birth is unknown.
PLACEHOLDER_BIRTH_DATES = [date(1900, 1, 1), date(1970, 1, 1)]


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that are transitively connected by shared identity keys.

    Each account gets an edge only to the smallest account id with the same key. This yields the
    same connected components as linking every pair, with just one edge per account and key.
    """
    tables = open_tables(spark, source)
    accounts_df = tables["customers"].withColumnRenamed("id", "customer_id")
    edges_df = with_group_aggregates(
        _build_identity_keys(accounts_df),
        ["key"],
        F.min("a").alias("b"),
        count("*").alias("accounts"),
        spread_by="a",
        having="accounts > 1",
    )
    components_df = connected_components(edges_df.filter("a <> b"))

    booking_counts_df = (
        all_bookings(tables).groupBy("customer_id").agg(count("*").alias("bookings"))
    )
    members_df = (
        lookup_join(
            accounts_df,
            "customer_id",
            components_df,
            {"component": "component"},
            key="node",
        )
        .withColumn("component", coalesce("component", "customer_id"))
        .join(booking_counts_df, "customer_id", "left")
    )
    return with_group_aggregates(
        members_df,
        ["component"],
        F.min("customer_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        or_zero(F.sum("bookings")).alias("cluster_bookings"),
        spread_by="customer_id",
    ).select("customer_id", "cluster_id", "cluster_size", "cluster_bookings")


def find_similar_addresses(
    spark: SparkSession,
    source: Source,
    threshold: Fraction = Fraction(4, 5),
    min_words: int = 5,
) -> DataFrame:
    """Return each address that has a near-duplicate with a smaller id, along with one such match.

    Uses the Jaccard similarity of the word sets, ignoring case, order and punctuation. Addresses
    with fewer than `min_words` words are treated as placeholders and excluded.
    """
    raw_addresses_df = open_tables(spark, source)["customer_addresses"]
    tokenized_df = raw_addresses_df.select(
        "id", distinct_words("complete_address").alias("words")
    )
    addresses_df = materialize(tokenized_df, "words").filter(
        size("words") >= max(min_words, 1)
    )
    return find_earlier_similar_sets(addresses_df, threshold).withColumnRenamed(
        "id", "address_id"
    )


def _build_identity_keys(accounts_df: DataFrame) -> DataFrame:
    """Return up to two `key` values for each account `a`: a phone key and a person key.

    The phone key is the last ten digits of the number, unless they are all the same digit. The
    person key combines birth date and name, provided no part is missing or a placeholder. It
    includes the length of the first name so that different first/last splits cannot collide.
    """
    digits = col("digits")
    first_name = col("first")
    last_name = col("last")
    is_placeholder = digits == repeat(digits.substr(1, 1), 10)
    phone_key = when((length(digits) == 10) & ~is_placeholder, digits)
    birth_date = when(
        ~col("dob").isin(PLACEHOLDER_BIRTH_DATES), col("dob").cast("string")
    )
    person_key = concat(
        birth_date,
        lit(":"),
        length(first_name).cast("string"),
        lit(":"),
        first_name,
        last_name,
    )
    return (
        accounts_df.withColumns(
            {
                "digits": right(regexp_replace("mobile_number", "[^0-9]", ""), lit(10)),
                "first": normalize_text("first_name"),
                "last": normalize_text("last_name"),
            }
        )
        .select(
            col("customer_id").alias("a"),
            explode(array(phone_key, person_key)).alias("key"),
        )
        .filter(col("key").isNotNull())
    )
