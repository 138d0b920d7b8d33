SELECT source, id, booking_time, slot
FROM (${described_bookings})
