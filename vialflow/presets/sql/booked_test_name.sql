SELECT source, id, test_id, title, master_name, test_name
FROM (${detailed_test_rows})
