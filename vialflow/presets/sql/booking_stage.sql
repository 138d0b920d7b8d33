SELECT source, id, booking_tracking_id, booking_stage
FROM (${described_bookings})
