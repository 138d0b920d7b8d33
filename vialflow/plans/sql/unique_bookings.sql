SELECT * FROM (${all_bookings})
WHERE source = 'live' OR id NOT IN (SELECT id FROM bookings)
