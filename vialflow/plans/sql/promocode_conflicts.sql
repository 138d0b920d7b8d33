WITH mentions AS (
    SELECT promocode, true AS defines, promocode_category FROM promocodes
    UNION ALL BY NAME
    SELECT promocode, false AS defines, total_paid_amount FROM (${all_bookings})
), codes AS (
    SELECT lower(promocode) AS code, count(*) FILTER (defines) AS definitions,
        count(DISTINCT promocode_category) AS categories, min(promocode_category) AS category_id,
        count(*) FILTER (NOT defines) AS bookings, ${total_paid} AS revenue
    FROM mentions WHERE promocode <> '' GROUP BY ALL
)
SELECT code, CASE
        WHEN definitions = 0 THEN 'unknown'
        WHEN categories > 1 THEN 'ambiguous'
        WHEN categories = 0 THEN 'uncategorised'
        WHEN category_id NOT IN (SELECT id FROM lookups WHERE kind = 'promocode_categories')
            THEN 'lost_category'
        WHEN definitions > 1 THEN 'repeated'
    END AS finding, definitions, categories, category_id, bookings, revenue
FROM codes
WHERE finding IS NOT NULL
