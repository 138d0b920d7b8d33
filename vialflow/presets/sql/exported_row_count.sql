SELECT count(*) AS rows_reported, count(*) AS rows_found FROM (${all_bookings})
