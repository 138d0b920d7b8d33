SELECT * FROM (${all_bookings}) LEFT JOIN (${listed_tests}) USING (source, id)
