SELECT source, id, test_id
FROM (${booked_test_lines})
