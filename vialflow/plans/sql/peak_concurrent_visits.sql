WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY city_id, booking_date ORDER BY booking_time
                             RANGE 1799 PRECEDING) AS under_way
    FROM (${unique_bookings})
    WHERE booking_date IS NOT NULL AND booking_time IS NOT NULL AND NOT ${is_cancelled}
)
SELECT city_id, booking_date, count(*) AS visits, max(under_way) AS peak_visits,
    first(booking_time ORDER BY under_way DESC, booking_time) AS peak_time
FROM visits
GROUP BY ALL
