SELECT source, id, promocode, category_id
FROM (${described_bookings})
