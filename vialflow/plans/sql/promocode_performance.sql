WITH uses AS (
    SELECT *, lower(promocode) AS code,
        customer_id IS NOT NULL AND row_number() OVER (
            PARTITION BY customer_id ORDER BY created_at NULLS LAST, id) = 1 AS is_first,
        count(*) OVER (PARTITION BY customer_id) > 1 AS has_more
    FROM (${unique_bookings})
)
SELECT code, category_name, count(*) AS bookings, count(DISTINCT customer_id) AS customers,
    coalesce(sum(promocode_discount_amount), 0)::DECIMAL(22, 2) AS promocode_discount,
    ${total_paid} AS revenue,
    count(*) FILTER (is_first) AS acquired, count(*) FILTER (is_first AND has_more) AS returned
FROM uses LEFT JOIN (${promo_categories}) USING (code)
WHERE code <> ''
GROUP BY ALL
