SELECT * FROM (${all_bookings}) WHERE booking_date IN (DATE '2025-02-28', DATE '2025-03-01')
