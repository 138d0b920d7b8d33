SELECT ${report_columns}
FROM (${described_bookings})
WHERE booking_date IN (DATE '2025-02-28', DATE '2025-03-01')
ORDER BY booking_date
