-- One row per booking row and catalogue id that its tests name.
SELECT DISTINCT source, id, test_and_package_id AS master_id
FROM (${detailed_test_rows}) SEMI JOIN (${all_bookings}) USING (source, id)
WHERE test_and_package_id IS NOT NULL
