SELECT city_id, booking_date, slot, city_name, count(*) AS bookings,
    count(*) FILTER (${is_cancelled}) AS cancelled,
    count(*) FILTER (NOT ${is_cancelled} AND phlebo_id IS NULL) AS unassigned,
    count(DISTINCT phlebo_id) FILTER (NOT ${is_cancelled}) AS phlebos
FROM (${described_bookings})
WHERE booking_date IS NOT NULL
GROUP BY ALL
