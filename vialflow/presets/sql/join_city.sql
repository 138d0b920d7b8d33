SELECT source, id, city_id, city_name
FROM (${described_bookings})
