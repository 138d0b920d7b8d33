WITH placed AS (
    SELECT *, date_trunc('day', changed_at)
        + to_hours(hour(changed_at) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
    FROM (${distinct_changes})
    WHERE op = 'insert' AND promocode <> ''
)
SELECT window_start, lower(promocode) AS code, count(*) AS uses,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(promocode_discount_amount), 0)::DECIMAL(22, 2) AS promocode_discount
FROM placed
GROUP BY ALL
HAVING uses >= 3
