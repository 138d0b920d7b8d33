SELECT * EXCLUDE (test_name, test_type)
FROM (${detailed_test_rows})
