"""Test that models beat a naive baseline on held-out data and have no target leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    select,
    write_tables,
)
from vialflow.models import recommendations
from vialflow.presets import predictions
from vialflow.sinks.dataset import Dataset

TURNAROUNDS_SQL = """
    WITH firsts AS (
        SELECT * FROM booking_changes WHERE op <> 'delete'
        QUALIFY row_number() OVER (PARTITION BY id, booking_tracking_id ORDER BY change_id) = 1
    )
    SELECT taken.id, taken.lab_id, taken.changed_at AS collected_at, done.changed_at AS reported_at,
        if(reported_at >= collected_at, epoch_us(reported_at - collected_at) / 36e8, NULL)
            AS actual_hours
    FROM firsts taken LEFT JOIN firsts done ON done.id = taken.id AND done.booking_tracking_id = 8
    WHERE taken.booking_tracking_id = 5
"""

FIRST_BOOKED_SQL = """
    SELECT customer_id, family_member_id, master_id, min(booking_date) < '2025-01-01'
    FROM (${all_bookings}) JOIN (${detailed_test_rows}) USING (source, id)
    WHERE customer_id + family_member_id + master_id IS NOT NULL AND booking_date IS NOT NULL
    GROUP BY customer_id, family_member_id, master_id
"""

# Maps each model to (prediction column, its upper bound, reference SQL for the other columns).
MODELS = {
    predictions.cancellation_risk: (
        "risk",
        1,
        """SELECT id, booking_date,
            CASE lower(booking_status) WHEN 'cancelled' THEN true WHEN 'completed' THEN false END
                AS was_cancelled
        FROM (${unique_bookings}) WHERE booking_date >= '2025-01-01'""",
    ),
    predictions.repeat_propensity: (
        "propensity",
        1,
        """SELECT customer_id, count(*) FILTER (created_at < '2024-12-01') AS past_bookings,
            DATE '2024-12-01' - max(created_at::DATE) FILTER (created_at < '2024-12-01')
                AS recency_days,
            bool_or(created_at >= '2024-12-01' AND created_at < '2025-01-30') AS booked_again
        FROM (${unique_bookings}) WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING past_bookings > 0""",
    ),
    predictions.turnaround_prediction: (
        "predicted_hours",
        math.inf,
        f"SELECT * EXCLUDE (reported_at) FROM ({TURNAROUNDS_SQL}) WHERE collected_at >= '2025-02-21'",
    ),
    predictions.demand_forecast: (
        "forecast",
        math.inf,
        """SELECT city_id, DATE '2025-02-01' + ahead::INTEGER AS booking_date,
            count(*) FILTER (b.booking_date - DATE '2025-02-01' = ahead) AS actual,
            count(*) FILTER (b.booking_date BETWEEN '2025-01-04' AND '2025-01-31') / 28 AS baseline
        FROM (SELECT *, unnest(range(14)) AS ahead FROM (${all_bookings})) b
        WHERE city_id IS NOT NULL
        GROUP BY city_id, ahead HAVING min(b.booking_date) < '2025-02-01'""",
    ),
    predictions.customer_segments: (
        "segment",
        4,
        "SELECT customer_id, recency_days, bookings, revenue FROM (${customer_value})",
    ),
}


def run_and_validate_model(spark, model, source) -> pd.DataFrame:
    """Return the model's output after range-checking predictions and comparing the rest to SQL."""
    (prediction_col, upper_bound, sql), result_df = MODELS[model], model(spark, source)
    assert_matches_sql(result_df.drop(prediction_col), source, sql)
    pdf = pd.DataFrame(collect_rows(result_df), columns=result_df.columns)
    assert all(
        math.isfinite(value) and 0 <= value <= upper_bound
        for value in pdf[prediction_col]
    )
    return pdf


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    assert min(num_pos, num_neg) >= 500
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("model", MODELS)
def test_models_handle_sparse_or_empty_training_data(spark, request, model, tables):
    run_and_validate_model(spark, model, request.getfixturevalue(tables))


def test_cancellation_risk_beats_lead_time_and_base_rate(spark, large_sample):
    labels_sql = """
        SELECT id, booking_date, ifnull(booking_date - created_at::DATE, 0), ${is_cancelled}
        FROM (${unique_bookings}) WHERE lower(booking_status) IN ('cancelled', 'completed')
            AND booking_date < '2025-02-21'
    """
    labels = pd.DataFrame(
        select(large_sample, labels_sql), columns=["id", "day", "lead", "outcome"]
    )
    base_rate = labels.outcome[labels.day < date(2025, 1, 1)].mean()
    pdf = run_and_validate_model(
        spark, predictions.cancellation_risk, large_sample
    ).merge(labels)
    assert roc_auc(pdf.risk, pdf.outcome) > roc_auc(pdf.lead, pdf.outcome)
    assert ((pdf.risk - pdf.outcome) ** 2).mean() < (
        (base_rate - pdf.outcome) ** 2
    ).mean()


def test_propensity_beats_frequency_and_recency_baselines(spark, large_sample):
    pdf = run_and_validate_model(spark, predictions.repeat_propensity, large_sample)
    model_auc, *baseline_aucs = (
        roc_auc(scores, pdf.booked_again)
        for scores in (pdf.propensity, pdf.past_bookings, -pdf.recency_days)
    )
    assert model_auc > max(baseline_aucs)


def test_turnaround_beats_median_baseline(spark, large_sample):
    median_sql = f"SELECT median(actual_hours) FROM ({TURNAROUNDS_SQL}) WHERE reported_at < '2025-02-21'"
    [(median,)] = select(large_sample, median_sql)
    pdf = run_and_validate_model(spark, predictions.turnaround_prediction, large_sample)
    actual = pdf.actual_hours.dropna()
    assert len(actual) >= 500
    assert (pdf.predicted_hours - actual).abs().mean() < (median - actual).abs().mean()


def test_forecast_beats_trailing_average_baseline(spark, large_sample):
    pdf = run_and_validate_model(spark, predictions.demand_forecast, large_sample)
    assert ((pdf.forecast - pdf.actual) ** 2).sum() < (
        (pdf.baseline - pdf.actual) ** 2
    ).sum()


def test_segments_are_compact_and_ordered_by_revenue(spark, large_sample):
    pdf = run_and_validate_model(spark, predictions.customer_segments, large_sample)
    log_features = np.log1p(
        pdf[["recency_days", "bookings", "revenue"]].astype(float).clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(pdf.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.revenue.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert distances[pdf.index, pdf.segment].sum() <= (scaled**2).sum().sum() / 2


def test_recommendations_exclude_booked_tests_and_beat_popularity_baseline(
    spark, large_sample
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for customer_id, member_id, master_id, is_train in select(
        large_sample, FIRST_BOOKED_SQL
    ):
        (train if is_train else holdout)[customer_id, member_id].add(master_id)
    for customer_id, member_id, *entry in collect_rows(
        predictions.recommended_tests(spark, large_sample)
    ):
        recommended[customer_id, member_id].append(entry)
    patient_counts = Counter(
        master_id for master_ids in train.values() for master_id in master_ids
    )
    by_popularity = sorted(
        patient_counts, key=lambda master_id: (-patient_counts[master_id], master_id)
    )

    assert recommended.keys() == train.keys()
    hits = baseline_hits = 0
    for patient, entries in recommended.items():
        ranks, master_ids, scores = zip(*sorted(entries), strict=True)
        unbooked = [
            master_id for master_id in by_popularity if master_id not in train[patient]
        ]
        assert ranks == (1, 2, 3, 4, 5)[: len(unbooked)] and len(
            set(master_ids)
        ) == len(master_ids)
        assert set(master_ids) <= set(unbooked) and list(scores) == sorted(
            scores, reverse=True
        )
        hits += bool(holdout[patient] & set(master_ids))
        baseline_hits += bool(holdout[patient] & set(unbooked[:5]))
    assert hits > baseline_hits


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_recommendations_match_reference_ranking_for_any_tile_size(
    spark, request, target, tables
):
    source = request.getfixturevalue(tables)
    train_df = recommendations.build_patient_histories(spark, source, date(2024, 3, 1))
    recommendations.train_recommender(train_df, target)
    model = Dataset(spark, target).current()
    popularity = dict(collect_rows(model.read("candidates")))
    affinities = Counter(
        {
            (item, candidate): share
            for item, candidate, share in collect_rows(model.read("affinities"))
        }
    )

    # These histories also contain items that were not seen during training.
    histories_df = recommendations.build_patient_histories(
        spark, source, date(2025, 1, 1)
    )
    expected = []
    for *patient, history in collect_rows(histories_df):
        scores = {
            candidate: len(history) * popularity[candidate]
            + sum(affinities[item, candidate] for item in history)
            for candidate in sorted(popularity.keys() - history)
        }
        for rank, (candidate, score) in enumerate(
            Counter(scores).most_common(5), start=1
        ):
            expected.append((*patient, rank, candidate, score / len(history) / 1e9))
    for tile_options in (
        {},
        {"tile_patients": 700, "tile_shares": len(popularity) ** 2 // 5 + 1},
    ):
        assert_same_rows(
            collect_rows(
                recommendations.recommend(histories_df, target, **tile_options)
            ),
            expected,
        )


def without_progress(rows):
    """Null out the fields populated after booking creation, for bookings dated 2025 or later."""
    null_fields = dict.fromkeys(
        ["status", "booking_status", "booking_tracking_id", "phlebo_id"]
    )
    return [
        row | null_fields if (row["booking_date"] or date.min).year >= 2025 else row
        for row in rows
    ]


def make_cutoff_filter(column, cutoff):
    return lambda rows: [
        row for row in rows if row[column] is None or row[column] < cutoff
    ]


@pytest.mark.parametrize(
    ("model", "keys", "hide"),
    [
        (predictions.cancellation_risk, ["id"], without_progress),
        (
            predictions.repeat_propensity,
            ["customer_id"],
            make_cutoff_filter("created_at", datetime(2024, 12, 1)),
        ),
        (
            predictions.demand_forecast,
            ["city_id", "booking_date"],
            make_cutoff_filter("booking_date", date(2025, 2, 1)),
        ),
    ],
)
def test_predictions_do_not_leak_future_data(spark, tmp_path, model, keys, hide):
    bookings = generate_edge_case_tables(seed=1)["history_bookings"]
    columns = [*keys, MODELS[model][0]]
    full_df = model(spark, write_tables(tmp_path / "whole", bookings=bookings))
    masked_df = model(spark, write_tables(tmp_path / "past", bookings=hide(bookings)))
    assert hide(bookings) != bookings and not full_df.isEmpty()
    assert_same_rows(collect_rows(masked_df, *columns), collect_rows(full_df, *columns))


def test_turnaround_does_not_leak_reports_after_cutoff(spark, awkward, tmp_path):
    unreported_sql = f"SELECT id FROM ({TURNAROUNDS_SQL}) WHERE (reported_at < '2025-02-21') IS NOT TRUE"
    unreported_ids = {booking_id for (booking_id,) in select(awkward, unreported_sql)}
    changes = [
        row
        for row in generate_edge_case_tables(seed=0)["booking_changes"]
        if row["id"] not in unreported_ids or row["booking_tracking_id"] == 5
    ]
    full_df = predictions.turnaround_prediction(spark, awkward)
    masked_df = predictions.turnaround_prediction(
        spark, write_tables(tmp_path, booking_changes=changes)
    )
    columns = ["id", "predicted_hours"]
    assert_same_rows(collect_rows(masked_df, *columns), collect_rows(full_df, *columns))
