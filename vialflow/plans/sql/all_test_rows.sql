SELECT 'live' AS source, booking_id AS id, test_id FROM booking_tests
UNION ALL
SELECT 'history', booking_id, test_id FROM history_booking_tests
