SELECT source, id, test_id, title, lab_type, test_and_package_id
FROM (${detailed_test_rows})
