WITH kept AS (
    SELECT booking_date, booking_admin_type AS code,
        if(customer_id IS NULL, NULL, row_number() OVER (
            PARTITION BY customer_id ORDER BY created_at NULLS LAST, id)) AS nth
    FROM (${unique_bookings})
    WHERE booking_date IS NOT NULL
)
SELECT date_trunc('month', booking_date)::DATE AS booking_month,
    count(*) FILTER (code = 1) AS platform_new, count(*) FILTER (code = 2) AS platform_repeat,
    count(*) FILTER (code = 3) AS lab_new, count(*) FILTER (code = 4) AS lab_repeat,
    count(*) FILTER (code = 5) AS corporate,
    count(*) FILTER ((code BETWEEN 1 AND 5) IS NOT TRUE) AS unlabelled,
    count(*) FILTER (code IN (1, 3) AND nth > 1) AS false_new,
    count(*) FILTER (code IN (2, 4) AND nth = 1) AS false_repeat
FROM kept
GROUP BY ALL
