SELECT source, id, booking_time, booking_time // 3600 AS hour, booking_time % 3600 // 60 AS minute
FROM (${described_bookings})
