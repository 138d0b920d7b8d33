"""Funnel, duration and transition metrics for the nine booking stages from order to completion."""

from datetime import date
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    pandas_udf,
    when,
)

from vialflow.functions import rules
from vialflow.functions.clock import epoch_seconds, resolve_date
from vialflow.functions.numbers import sum_if
from vialflow.operators.ranks import cumulative_counts, quantile
from vialflow.plans.bookings import all_bookings
from vialflow.plans.changes import build_change_sequences, is_delete
from vialflow.sources.tables import Source, open_tables

# Extra state for cancelled bookings, in addition to stages 1 to 9.
_CANCELLED_STAGE = 0


def stage_funnel(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Count the bookings per lab that reached each stage, and those cancelled or overdue in it.

    A booking is overdue if it is dated before `run_date` and is neither completed nor cancelled.
    """
    is_overdue = (
        ~rules.is_cancelled()
        & (col("booking_date") < resolve_date(spark, run_date))
        & (col("booking_tracking_id") != rules.STAGE_COMPLETED)
    )
    stage_counts = (
        all_bookings(open_tables(spark, source))
        .where(rules.has_known_stage())
        .groupBy("lab_id", "booking_tracking_id")
        .agg(
            count("*").alias("bookings"),
            count_if(rules.is_cancelled()).alias("cancelled"),
            count_if(is_overdue).alias("overdue"),
        )
    )
    is_at_stage = col("booking_tracking_id") == col("stage")
    reached_count = sum_if(col("booking_tracking_id") >= col("stage"), "bookings")
    return (
        stage_counts.withColumn("stage", explode(lit(list(rules.STAGES))))
        .groupBy("lab_id", "stage")
        .agg(
            rules.code_to_label(col("stage"), rules.STAGES).alias("booking_stage"),
            reached_count.alias("reached"),
            sum_if(is_at_stage, "bookings").alias("at_stage"),
            sum_if(is_at_stage, "cancelled").alias("cancelled"),
            sum_if(is_at_stage, "overdue").alias("overdue"),
            (reached_count / F.sum("bookings")).alias("reached_share"),
        )
    )


def stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, median and 90th percentile of time spent in each stage, per lab.

    `spells` counts the intervals spent in a stage; re-entering a stage starts a new interval. Each
    booking's last interval is still open and is excluded.
    """
    changes = open_tables(spark, source)["booking_changes"]
    intervals = (
        build_change_sequences(
            changes.where(~is_delete() & rules.has_known_stage()),
            "lab_id",
            col("booking_tracking_id").alias("stage"),
            epoch_seconds(col("changed_at")).alias("start"),
        )
        .with_previous("previous_stage", col("stage"))
        .then(lambda df: df.where(~col("stage").eqNullSafe(col("previous_stage"))))
        .with_next("end", col("start"))
        .rows.where(col("end").isNotNull())
        .withColumn("seconds", col("end") - col("start"))
    )
    total_seconds = F.sum(col("seconds").cast("double") * col("rows"))
    return (
        cumulative_counts(intervals, ["lab_id", "stage"], "seconds")
        .groupBy("lab_id", "stage")
        .agg(
            F.sum("rows").alias("spells"),
            (total_seconds / F.sum("rows")).alias("mean_seconds"),
            quantile("seconds", Fraction(1, 2)).alias("p50_seconds"),
            quantile("seconds", Fraction(9, 10)).alias("p90_seconds"),
        )
    )


def compute_completion_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the probability that a booking in each stage eventually completes, per city.

    Observed stage transitions, including backward transitions and cancellations, form a Markov
    chain. Spark aggregates the counts, leaving a 10x10 transition matrix to solve for each city.
    """
    state = when(rules.is_cancelled(), _CANCELLED_STAGE).when(
        rules.has_known_stage(), col("booking_tracking_id")
    )
    changes = open_tables(spark, source)["booking_changes"].where(
        ~is_delete() & state.isNotNull()
    )
    is_in_progress = col("stage").between(rules.STAGE_PLACED, rules.STAGE_COMPLETED - 1)
    transition_counts = (
        build_change_sequences(changes, "city_id", state.alias("stage"))
        .with_next("to", col("stage"))
        .rows.where(is_in_progress & (col("to") != col("stage")))
        .groupBy("city_id", "stage", "to")
        .agg(count("*").alias("moves"))
    )
    chains = transition_counts.groupBy("city_id").agg(
        collect_list(array("stage", "to", "moves")).alias("chain")
    )
    return chains.select("city_id", inline(_make_completion_solver()("chain")))


def _make_completion_solver():
    """Build a pandas UDF mapping [from, to, count] transitions to completion probabilities."""
    target = rules.STAGE_COMPLETED

    def solve_chain(transitions: np.ndarray) -> list[dict]:
        from_stage, to_stage, counts = np.stack(transitions).T
        count_matrix = np.zeros((target + 1, target + 1), dtype=np.int64)
        count_matrix[from_stage, to_stage] = counts
        totals = count_matrix.sum(axis=1)
        transition_matrix = count_matrix / np.maximum(totals, 1)[:, None]
        # States that cannot reach the target stay exactly 0 and are excluded from the system,
        # since they could make it singular.
        reachable = np.linalg.matrix_power(
            (count_matrix > 0) | np.eye(target + 1, dtype=bool), target
        )
        states = np.flatnonzero(reachable[:target, target])
        probs = np.zeros(target + 1)
        probs[states] = np.linalg.solve(
            np.eye(len(states)) - transition_matrix[np.ix_(states, states)],
            transition_matrix[states, target],
        )
        return [
            {
                "stage": stage,
                "moves": totals[stage],
                "completion_chance": min(probs[stage], 1.0),
            }
            for stage in np.flatnonzero(totals)
        ]

    @pandas_udf("array<struct<stage: int, moves: bigint, completion_chance: double>>")
    def solve_chains_udf(chains: pd.Series) -> pd.Series:
        return chains.map(solve_chain)

    return solve_chains_udf
