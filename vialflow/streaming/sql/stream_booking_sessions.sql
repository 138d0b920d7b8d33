WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at)
        + INTERVAL 30 MINUTE AS follows_pause
    FROM bookings
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY created_at) AS nth
    FROM marked
)
SELECT customer_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS bookings, count(DISTINCT family_member_id) AS patients,
    ${total_paid} AS booked_amount
FROM numbered
GROUP BY customer_id, nth
