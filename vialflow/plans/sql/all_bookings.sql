SELECT 'live' AS source, * FROM bookings
UNION ALL
SELECT 'history', * FROM history_bookings
