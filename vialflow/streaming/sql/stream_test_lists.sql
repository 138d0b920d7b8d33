SELECT b.id, (SELECT count(*) FROM booking_tests WHERE booking_id = b.id) AS test_rows,
    tests, tests_type
FROM bookings b LEFT JOIN (${listed_tests}) lists ON lists.source = 'live' AND lists.id = b.id
