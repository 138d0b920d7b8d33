WITH calendar AS (
    SELECT city_id,
        unnest(generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY))::DATE AS day
    FROM (${all_bookings})
    GROUP BY city_id
), days AS (
    SELECT calendar.city_id, day AS booking_date, count(id) AS bookings, ${total_paid} AS revenue
    FROM calendar
    LEFT JOIN (${all_bookings}) b
        ON b.city_id IS NOT DISTINCT FROM calendar.city_id AND b.booking_date = day
    GROUP BY calendar.city_id, day
)
SELECT *,
    (sum(revenue) OVER (PARTITION BY city_id ORDER BY booking_date ROWS 6 PRECEDING))
        ::DECIMAL(22, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY city_id, last_day(booking_date) ORDER BY booking_date))
        ::DECIMAL(22, 2) AS revenue_month_to_date,
    lag(revenue, 7) OVER (PARTITION BY city_id ORDER BY booking_date) AS revenue_week_before
FROM days
