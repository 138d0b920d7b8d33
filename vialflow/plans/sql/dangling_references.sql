WITH links AS (
    SELECT unnest(['bookings', 'history_bookings']) AS table_name, column_name, target
    FROM (VALUES ('customer_id', 'customers'), ('family_member_id', 'customer_family_members'),
        ('address_id', 'customer_addresses'), ('city_id', 'cities'), ('lab_id', 'labs'),
        ('lab_branch_id', 'labs_branches'), ('phlebo_id', 'phlebos'), ('booking_by_id', 'manages'),
        ('promocode', 'promocodes')) of_bookings(column_name, target)
    UNION ALL
    VALUES ('booking_tests', 'booking_id', 'bookings'), ('booking_tests', 'test_id', 'lab_tests'),
        ('history_booking_tests', 'booking_id', 'history_bookings'),
        ('history_booking_tests', 'test_id', 'lab_tests'),
        ('lab_tests', 'test_and_package_id', 'tests_and_packages_masters'),
        ('promocodes', 'promocode_category', 'promocode_categories')
), records AS (
    SELECT 'bookings' AS table_name, * FROM bookings
    UNION ALL BY NAME SELECT 'history_bookings' AS table_name, * FROM history_bookings
    UNION ALL BY NAME SELECT 'booking_tests' AS table_name, * FROM booking_tests
    UNION ALL BY NAME SELECT 'history_booking_tests' AS table_name, * FROM history_booking_tests
    UNION ALL BY NAME SELECT 'lab_tests' AS table_name, * FROM lab_tests
    UNION ALL BY NAME SELECT 'promocodes' AS table_name, * FROM promocodes
), cells AS (
    SELECT table_name, column_name, true AS present,
        if(column_name = 'family_member_id', nullif(cell, '0'), cell) AS link
    FROM (SELECT lower(COLUMNS(*)::VARCHAR) FROM records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
), targets(target, link) AS (
    SELECT kind, id::VARCHAR FROM lookups
    WHERE kind IN ('cities', 'labs', 'labs_branches', 'phlebos', 'manages', 'promocode_categories')
    UNION SELECT table_name, id::VARCHAR FROM records
    UNION SELECT 'customers', id::VARCHAR FROM customers
    UNION SELECT 'customer_family_members', id::VARCHAR FROM customer_family_members
    UNION SELECT 'customer_addresses', id::VARCHAR FROM customer_addresses
    UNION SELECT 'tests_and_packages_masters', id::VARCHAR FROM tests_and_packages_masters
    UNION SELECT 'promocodes', lower(promocode) FROM promocodes
)
SELECT table_name, column_name, count(present) AS total_rows,
    count(present) - count(cells.link) AS unset_rows,
    count(targets.link) AS matched_rows,
    count(cells.link) - count(targets.link) AS dangling_rows,
    count(DISTINCT cells.link) FILTER (targets.link IS NULL) AS dangling_values
FROM links
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN targets ON targets.target = links.target AND targets.link = cells.link
GROUP BY table_name, column_name
