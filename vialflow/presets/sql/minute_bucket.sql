SELECT source, id, booking_time % 3600 // 60 AS minute, booking_time % 3600 // 1800 * 30 AS bucket
FROM (${described_bookings})
