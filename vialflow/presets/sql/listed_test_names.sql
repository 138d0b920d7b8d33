SELECT source, id, tests
FROM (${described_bookings})
