"""Recommend lab tests to patients using item-based collaborative filtering.

For each pair of catalogue items, the model stores an affinity: the fraction of the first item's
patients who also booked the second. A candidate's score is its mean affinity over the patient's
booked items, plus a small popularity term that ranks candidates with no co-occurrences.
"""

from datetime import date
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    floor,
    row_number,
    sort_array,
)

from vialflow.functions.nulls import all_not_null
from vialflow.operators.cooccurrence import count_cooccurrences
from vialflow.operators.joins import lookup_join, union_all
from vialflow.operators.tiles import TileSide, map_tiles
from vialflow.plans import links
from vialflow.plans.bookings import PATIENT_KEY, all_bookings
from vialflow.sinks.dataset import Dataset
from vialflow.sources.tables import Source, open_tables
from vialflow.storage import materialize
from vialflow.workers import Batches

# Affinities are fixed-point integers, so sums and ties do not depend on summation order.
_FIXED_POINT_SCALE = 10**9
_POPULARITY_WEIGHT = 0.01
# Added to an item's patient count to shrink the affinities of items with little support.
_SHRINKAGE = 10

_PATIENTS_PER_BATCH = 2000
_RANKING_SCHEMA = "master_id bigint, points bigint, entries int"


def recommend_tests(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    before: date,
    places: int = 5,
) -> DataFrame:
    """Train on bookings dated earlier than `before`, and recommend new tests to those patients."""
    histories = materialize(build_patient_histories(spark, source, before), "histories")
    train_recommender(histories, model_folder)
    return recommend(histories, model_folder, places)


def build_patient_histories(
    spark: SparkSession, source: Source, before: date
) -> DataFrame:
    """Return each patient's `masters`: the sorted, distinct catalogue ids booked until `before`.

    Bookings dated on or after `before` are excluded.
    """
    tables = open_tables(spark, source)
    is_eligible = all_not_null(*PATIENT_KEY) & (col("booking_date") < before)
    return (
        links.with_masters(
            all_bookings(tables).filter(is_eligible), tables, listed_only=True
        )
        .select(*PATIENT_KEY, explode("masters").alias("master_id"))
        .groupBy(*PATIENT_KEY)
        .agg(sort_array(collect_set("master_id")).alias("masters"))
    )


def train_recommender(histories: DataFrame, model_folder: str) -> None:
    """Publish the `candidates` with their popularity, and the `affinities` between them."""
    counts = materialize(count_cooccurrences(histories, "masters"), "pairs")
    patient_count = counts.filter("a IS NULL").select("baskets").scalar()
    item_counts = counts.filter("a = b")
    pair_counts = counts.filter("a < b")
    symmetric_pairs = pair_counts.unionByName(pair_counts.toDF("b", "a", "baskets"))

    def to_fixed_point(ratio: Column) -> Column:
        return floor(ratio * _FIXED_POINT_SCALE)

    candidates = item_counts.select(
        col("a").alias("master_id"),
        to_fixed_point(_POPULARITY_WEIGHT * col("baskets") / patient_count).alias(
            "popularity"
        ),
    )
    affinities = lookup_join(
        symmetric_pairs, "a", item_counts, {"with_a": "baskets"}, key="a"
    ).select(
        col("a").alias("had"),
        col("b").alias("master_id"),
        to_fixed_point(col("baskets") / (col("with_a") + _SHRINKAGE)).alias("share"),
    )
    with Dataset(histories.sparkSession, model_folder).publish() as draft:
        draft.facts["candidates"] = draft.write("candidates", candidates)
        draft.write("affinities", affinities)


def recommend(
    histories: DataFrame,
    model_folder: str,
    places: int = 5,
    tile_patients: int = 10_000,
    tile_shares: int = 2_000_000,
) -> DataFrame:
    """Return the top `places` candidates for each patient, excluding items already booked.

    Patients are partitioned into blocks of about `tile_patients`, and candidates into blocks with
    about `tile_shares` affinities. A task ranks one candidate block for one patient block, so the
    full model need not fit in one task and popular items do not cause skew.
    """
    model = Dataset(histories.sparkSession, model_folder).current()
    patient_blocks = max(1, ceil(histories.count() / tile_patients))
    candidate_blocks = max(1, ceil(model.facts["candidates"] ** 2 / tile_shares))
    scores = union_all([model.read("candidates"), model.read("affinities")])
    ranked = map_tiles(
        TileSide(histories, PATIENT_KEY, patient_blocks),
        TileSide(scores, ["master_id"], candidate_blocks),
        partial(_rank_tile, places=places),
        f"{histories.select(PATIENT_KEY).schema.toDDL()}, {_RANKING_SCHEMA}",
    )
    rank_window = Window.partitionBy(*PATIENT_KEY).orderBy(desc("points"), "master_id")
    return ranked.select(
        *PATIENT_KEY,
        row_number().over(rank_window).alias("place"),
        "master_id",
        (col("points") / col("entries") / _FIXED_POINT_SCALE).alias("score"),
    ).filter(col("place") <= places)


def _rank_tile(histories: pa.Table, scores: pa.Table, places: int) -> Batches:
    candidates = (
        scores.select(["master_id", "popularity"]).drop_null().sort_by("master_id")
    )
    affinities = scores.select(["had", "master_id", "share"]).drop_null()
    candidate_ids, popularity = (column.to_numpy() for column in candidates.columns)
    source_ids, target_ids, affinity = (
        column.to_numpy() for column in affinities.columns
    )
    known_ids = np.union1d(source_ids, candidate_ids)
    weights = np.zeros((len(known_ids), len(candidate_ids)), np.int64)
    weights[
        np.searchsorted(known_ids, source_ids),
        np.searchsorted(candidate_ids, target_ids),
    ] = affinity
    is_same_item = known_ids[:, None] == candidate_ids

    for batch in histories.to_batches(_PATIENTS_PER_BATCH):
        lengths = batch["masters"].value_lengths().to_numpy()
        master_ids = batch["masters"].flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        is_known = np.isin(master_ids, known_ids)
        raw_scores = np.outer(lengths, popularity)
        is_booked = np.zeros(raw_scores.shape, dtype=bool)
        for position in range(lengths.max(initial=0)):
            rows = np.flatnonzero(lengths > position)
            rows = rows[is_known[starts[rows] + position]]
            item_indices = np.searchsorted(
                known_ids, master_ids[starts[rows] + position]
            )
            raw_scores[rows] += weights[item_indices]
            is_booked[rows] |= is_same_item[item_indices]
        raw_scores[is_booked] = -1
        for _ in range(places):
            top_indices = (np.arange(len(batch)), raw_scores.argmax(axis=1))
            output_columns = {
                **{name: batch[name] for name in PATIENT_KEY},
                "master_id": candidate_ids[top_indices[1]],
                "points": raw_scores[top_indices],
                "entries": lengths,
            }
            yield pa.record_batch(output_columns).filter(raw_scores[top_indices] >= 0)
            raw_scores[top_indices] = -1
