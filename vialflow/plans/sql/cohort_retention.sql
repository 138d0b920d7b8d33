WITH kept AS (
    SELECT *,
        date_trunc('month', min(booking_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM (${unique_bookings})
    WHERE customer_id IS NOT NULL AND booking_date IS NOT NULL AND NOT ${is_cancelled}
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM kept GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, booking_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS customers, cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention, ${total_paid} AS revenue
FROM kept JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
