SELECT source, id, phlebo_id, phlebo_name
FROM (${described_bookings})
