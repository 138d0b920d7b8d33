SELECT city_id, booking_date, days_ahead,
    count(*) FILTER (booking_date - created_at::DATE >= days_ahead) AS booked,
    count(*) AS final_bookings, booked / final_bookings AS booked_share
FROM (SELECT *, unnest([0, 1, 2, 3, 7, 14]) AS days_ahead FROM (${all_bookings}))
WHERE booking_date IS NOT NULL AND created_at IS NOT NULL
GROUP BY city_id, booking_date, days_ahead
