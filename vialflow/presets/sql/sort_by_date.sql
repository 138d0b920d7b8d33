SELECT source, id, booking_date
FROM (${described_bookings})
ORDER BY booking_date NULLS FIRST
