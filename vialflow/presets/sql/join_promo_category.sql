SELECT source, id, category_id, category_name
FROM (${described_bookings})
