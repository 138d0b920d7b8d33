SELECT source, id, booking_time // 3600 AS hour, printf('%02d', booking_time // 3600) AS padded
FROM (${described_bookings})
