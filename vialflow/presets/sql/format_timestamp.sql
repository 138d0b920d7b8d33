SELECT source, id, created_at, date_trunc('second', created_at)::VARCHAR AS cell
FROM (${described_bookings})
