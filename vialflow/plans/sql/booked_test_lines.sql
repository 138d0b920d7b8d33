SELECT source, id, booking_date, lab_id, test_id, master_id, test_name, test_type
FROM (${all_bookings}) LEFT JOIN (${detailed_test_rows}) USING (source, id)
