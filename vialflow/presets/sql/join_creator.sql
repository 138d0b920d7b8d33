SELECT source, id, booking_by_id, created_by_name
FROM (${described_bookings})
