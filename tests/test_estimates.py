"""Compare approximate aggregations with their exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import make_records, collect_rows, select, write_tables
from vialflow.plans import estimates
from vialflow.presets.batch import approx_patient_reach


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def pair_with_exact(approx_rows, exact_rows):
    """Join approximate and exact rows on their first two columns and pair the remaining values."""
    exact_by_key = {row[:2]: row[2:] for row in exact_rows}
    assert len(approx_rows) == len(exact_by_key) and {
        row[:2] for row in approx_rows
    } == set(exact_by_key)
    return [(row[2:], exact_by_key[row[:2]]) for row in approx_rows]


def assert_close(comparisons):
    """Assert that 99% of errors are within max(5% of scale, 2), and all within three times that."""
    errors = [
        abs(approx - exact) / max(0.05 * scale, 2)
        for approx, exact, scale in comparisons
    ]
    assert sum(error > 1 for error in errors) <= 0.01 * len(errors)
    assert all(error <= 3 for error in errors)


def test_patient_reach(spark, source):
    exact_sql = """
        SELECT city_id, date_trunc('month', booking_date)::DATE AS booking_month,
            count(DISTINCT (customer_id, family_member_id)), count(*)
        FROM (${all_bookings})
        WHERE customer_id + family_member_id + city_id IS NOT NULL AND booking_date IS NOT NULL
        GROUP BY CUBE (city_id, booking_month) HAVING count(*) > 0
    """
    pairs = pair_with_exact(
        collect_rows(approx_patient_reach(spark, source)), select(source, exact_sql)
    )
    assert all(approx[1] == exact[1] for approx, exact in pairs)
    assert_close([(approx[0], exact[0], exact[0]) for approx, exact in pairs])


def test_rolling_customers(spark, source):
    exact_sql = """
        SELECT DISTINCT lab_id, booking_date, count(*) OVER w, count(DISTINCT customer_id) OVER w
        FROM (${all_bookings})
        WHERE lab_id + customer_id IS NOT NULL AND booking_date IS NOT NULL
        WINDOW w AS (PARTITION BY lab_id ORDER BY booking_date RANGE INTERVAL 29 DAY PRECEDING)
    """
    pairs = pair_with_exact(
        collect_rows(estimates.approx_rolling_customers(spark, source)),
        select(source, exact_sql),
    )
    assert all(approx[0] == exact[0] and approx[1] >= 1 for approx, exact in pairs)
    assert_close([(approx[1], exact[1], exact[1]) for approx, exact in pairs])


def test_lab_overlap(spark, source):
    customers_sql = """
        SELECT lab_id, list(customer_id) FROM (${all_bookings})
        WHERE lab_id + customer_id IS NOT NULL GROUP BY lab_id
    """
    lab_customers = {
        lab_id: set(customers) for lab_id, customers in select(source, customers_sql)
    }
    exact_rows = [
        (
            a,
            b,
            len(lab_customers[a] | lab_customers[b]),
            len(lab_customers[a] & lab_customers[b]),
        )
        for a in lab_customers
        for b in lab_customers
        if a < b
    ]
    pairs = pair_with_exact(
        collect_rows(estimates.approx_lab_overlap(spark, source)), exact_rows
    )
    assert all(
        0 <= intersection_size <= union_size
        for (union_size, intersection_size), _ in pairs
    )
    for metric_index in (0, 1):
        assert_close(
            [
                (approx[metric_index], exact[metric_index], exact[0])
                for approx, exact in pairs
            ]
        )


def test_revenue_quantiles(spark, source):
    exact_sql = """
        SELECT if(grouping(city_id), 'all', 'city'), city_id, list_sort(list(total_paid_amount))
        FROM (${all_bookings}) WHERE total_paid_amount IS NOT NULL
        GROUP BY ROLLUP (city_id) HAVING count(*) > 0
    """
    approx_rows = collect_rows(estimates.approx_revenue_quantiles(spark, source))
    for (count, *quantiles), (amounts,) in pair_with_exact(
        approx_rows, select(source, exact_sql)
    ):
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_heavy_hitters_found(spark, source):
    exact_sql = "SELECT test_id, count(*) FROM (${all_test_rows}) WHERE test_id NOTNULL GROUP BY ALL"
    counts = dict(select(source, exact_sql))
    total = sum(counts.values())
    heavy_hitters = collect_rows(estimates.approx_heavy_tests(spark, source))
    assert {test_id for test_id, n in counts.items() if n >= total / 500} <= {
        row[0] for row in heavy_hitters
    }
    for test_id, estimate, reported_total in heavy_hitters:
        assert reported_total == total and counts[test_id] >= total / 1000
        assert abs(estimate - counts[test_id]) <= total / 1000


def test_heavy_tests(spark, source):
    assert_heavy_hitters_found(spark, source)


def test_heavy_tests_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    test_ids = [-1] * 200 + [-2] * 99 + list(range(99_501)) + [-3] * 200
    source = write_tables(
        tmp_path, booking_tests=make_records("test_id", *zip(test_ids))
    )
    assert_heavy_hitters_found(spark, source)
