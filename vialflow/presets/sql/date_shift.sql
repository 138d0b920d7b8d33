SELECT source, id, booking_date, booking_date + 1 AS next_day
FROM (${described_bookings})
