SELECT source, id, tests_type
FROM (${described_bookings})
