SELECT source, id, booking_time, ${duration_text} AS cell
FROM (${described_bookings})
