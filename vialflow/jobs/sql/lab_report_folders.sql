SELECT lab_id, lab_name, count(*) AS rows_written,
    count(*) FILTER (ifnull(tests, '') = '') AS rows_without_tests, ${total_paid} AS revenue
FROM (${described_bookings})
WHERE booking_date IN (DATE '2025-02-28', DATE '2025-03-01')
GROUP BY ALL
