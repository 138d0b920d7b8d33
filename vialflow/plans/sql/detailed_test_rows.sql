SELECT r.*, offer.title, offer.type AS lab_type, offer.test_and_package_id,
    master.id AS master_id, master.name AS master_name, master.type AS master_type,
    ifnull(offer.title, master.name) AS test_name,
    if(offer.title IS NULL, master.type, offer.type) AS test_type
FROM (${all_test_rows}) r
LEFT JOIN lab_tests offer ON offer.id = r.test_id
LEFT JOIN tests_and_packages_masters master ON master.id = offer.test_and_package_id
