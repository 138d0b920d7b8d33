SELECT source, id, booking_date, age_on AS run_date, (booking_date - age_on)::INTEGER AS days_ahead
FROM (${described_bookings})
