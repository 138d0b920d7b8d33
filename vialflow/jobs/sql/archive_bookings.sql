WITH moved AS (
    SELECT id FROM bookings
    WHERE booking_date < '2025-02-21' AND lower(booking_status) IN ('completed', 'cancelled')
)
SELECT if(id IN (FROM moved), 'history', b.source) AS source, id, booking_date, booking_status,
    total_paid_amount,
    (SELECT count(*) FROM (${all_test_rows}) r WHERE r.source = b.source AND r.id = b.id)
        AS test_rows
FROM (${all_bookings}) b
WHERE b.source = 'live' OR id NOT IN (FROM moved)
