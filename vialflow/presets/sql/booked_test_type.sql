SELECT source, id, test_id, title, lab_type, master_type, test_type
FROM (${detailed_test_rows})
