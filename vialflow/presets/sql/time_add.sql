SELECT source, id, booking_time, booking_time + 1800 AS one_slot_later
FROM (${described_bookings})
