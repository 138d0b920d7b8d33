"""Test results that have no exact SQL equivalent, using invariants or a brute-force reference."""

from collections import Counter, defaultdict

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_change_record,
    make_records,
    collect_rows,
    select,
    write_tables,
)
from vialflow.plans.dispatch import assign_phlebos
from vialflow.plans.identity import find_similar_addresses
from vialflow.plans.quality import draw_audit_sample
from vialflow.plans.stages import compute_completion_probabilities
from vialflow.presets import RUN_DATE

ELIGIBLE_COLLECTORS_SQL = """
    WITH visits AS (
        SELECT *, floor(booking_time / 1800)::BIGINT AS slot_no
        FROM (${described_bookings}) WHERE NOT ${is_cancelled}
    )
    SELECT id, booking_date, slot_no, pincode, ARRAY(
        SELECT id FROM lookups WHERE kind = 'phlebos'
        INTERSECT SELECT phlebo_id FROM visits
            WHERE source = 'history' AND pincode = wanted.pincode AND pincode <> ''
        EXCEPT SELECT phlebo_id FROM visits
            WHERE source = 'live' AND booking_date = wanted.booking_date
                AND slot_no = wanted.slot_no
    )
    FROM visits wanted
    WHERE source = 'live' AND phlebo_id IS NULL AND booking_date >= '2025-02-28' AND slot_no >= 0
"""

STATE_TRANSITIONS_SQL = """
    WITH states AS (
        SELECT *, if(${is_cancelled}, -1, booking_tracking_id) AS state FROM (${distinct_changes})
        WHERE op <> 'delete' AND (${is_cancelled} OR booking_tracking_id BETWEEN 1 AND 9)
    )
    SELECT city_id, state, lead(state) OVER (PARTITION BY id ORDER BY change_id) AS next
    FROM states
    QUALIFY next <> state AND state BETWEEN 1 AND 8
"""

MATCHING_ADDRESSES_SQL = r"""
    WITH sets AS (
        SELECT id, list_distinct(regexp_extract_all(lower(complete_address), '[\p{L}\p{Nd}]+')) AS w
        FROM customer_addresses
    ), words AS (SELECT id, len(w) AS size, unnest(w) AS word FROM sets WHERE len(w) >= 5)
    SELECT a.id, b.id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM words a JOIN words b ON a.word = b.word AND b.id < a.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING similarity >= 0.8
"""


@pytest.fixture
def crowded_slot(tmp_path):
    """Forty unassigned bookings in one slot, across two pincodes that share one of few collectors."""
    unassigned = [(n, RUN_DATE, 36000 + n, 1 + n % 2, None) for n in range(40)]
    assigned = (50, RUN_DATE, 36000, 1, 4)
    history = [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 3), (5, 2, 4), (6, 2, 99)]
    return write_tables(
        tmp_path,
        bookings=make_records(
            "id booking_date booking_time address_id phlebo_id", *unassigned, assigned
        ),
        history_bookings=make_records("id address_id phlebo_id", *history),
        customer_addresses=make_records("id pincode", (1, "111111"), (2, "222222")),
        lookups=[{"id": phlebo_id, "kind": "phlebos"} for phlebo_id in range(1, 5)],
    )


@pytest.mark.parametrize("tables", ["large_sample", "awkward", "crowded_slot", "empty"])
def test_phlebo_assignments_satisfy_constraints(spark, request, configure, tables):
    configure(LARGE_SCALE_CONF)
    source = request.getfixturevalue(tables)
    expected = select(source, ELIGIBLE_COLLECTORS_SQL)
    assignments = assign_phlebos(spark, source, RUN_DATE).collect()
    assert_same_rows(
        [row[:5] for row in assignments], [(*row[:4], len(row[4])) for row in expected]
    )

    eligible = {row[0]: row[4] for row in expected}
    slot_counts = Counter(
        (row.booking_date, row.slot_no, row.phlebo_id) for row in assignments
    )
    for row in assignments:
        if row.phlebo_id is None:
            assert all(
                slot_counts[row.booking_date, row.slot_no, phlebo_id]
                for phlebo_id in eligible[row.id]
            )
        else:
            assert row.phlebo_id in eligible[row.id]
            assert slot_counts[row.booking_date, row.slot_no, row.phlebo_id] == 1


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_completion_probabilities_match_fixed_point_iteration(spark, request, tables):
    source = request.getfixturevalue(tables)
    transitions = defaultdict(Counter)
    for city, stage, next_stage in select(source, STATE_TRANSITIONS_SQL):
        transitions[city, stage][next_stage] += 1
    probabilities = defaultdict(float, {(city, 9): 1.0 for city, _ in transitions})
    for _ in range(1000):
        for (city, stage), counts in transitions.items():
            weighted_sum = sum(
                probabilities[city, next_stage] * n for next_stage, n in counts.items()
            )
            probabilities[city, stage] = weighted_sum / counts.total()
    expected = [
        (*state, counts.total(), probabilities[state])
        for state, counts in transitions.items()
    ]
    assert_same_rows(
        collect_rows(compute_completion_probabilities(spark, source)), expected
    )


def test_closed_cycle_has_zero_completion_probability(spark, tmp_path):
    changes = [
        make_change_record(
            change_id, 1, "update", "2025-01-01", booking_tracking_id=stage
        )
        for change_id, stage in enumerate([1, 2, 1])
    ]
    result_df = compute_completion_probabilities(
        spark, write_tables(tmp_path, booking_changes=changes)
    )
    assert sorted(collect_rows(result_df)) == [(None, 1, 1, 0.0), (None, 2, 1, 0.0)]


def test_finds_every_address_with_an_earlier_match(spark, sample):
    matches = select(sample, MATCHING_ADDRESSES_SQL)
    actual = collect_rows(find_similar_addresses(spark, sample))
    assert actual and set(actual) <= set(matches)
    assert sorted(row[0] for row in actual) == sorted({row[0] for row in matches})


def test_audit_sample_has_exact_size_and_is_unbiased(spark, large_sample):
    completed_sql = """
        SELECT id, lab_id, booking_date, count(*) OVER (PARTITION BY lab_id) AS n,
            n / ceil(n / 50), (rank() OVER (PARTITION BY lab_id ORDER BY id) - 0.5) / n
        FROM (${unique_bookings}) WHERE lower(booking_status) = 'completed'
    """
    percentiles = {row[:5]: row[5] for row in select(large_sample, completed_sql)}
    sampled = collect_rows(draw_audit_sample(spark, large_sample))
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(percentiles)
    assert Counter(row[1] for row in sampled) == {
        row[1]: -(-row[3] // 50) for row in percentiles
    }
    mean_percentile = sum(percentiles[row] for row in sampled) / len(sampled)
    assert abs(mean_percentile - 0.5) <= 1.5 / len(sampled) ** 0.5
