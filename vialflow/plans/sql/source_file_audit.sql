-- For a source whose files are all sound, counted from the rows instead of the footers.
WITH counted AS (
    SELECT 'bookings' AS table_name, ${column_figures} FROM bookings
    UNION ALL BY NAME
    SELECT 'history_bookings' AS table_name, ${column_figures} FROM history_bookings
    UNION ALL BY NAME
    SELECT 'booking_tests' AS table_name, ${column_figures} FROM booking_tests
    UNION ALL BY NAME
    SELECT 'history_booking_tests' AS table_name, ${column_figures} FROM history_booking_tests
    UNION ALL BY NAME
    SELECT 'booking_changes' AS table_name, ${column_figures} FROM booking_changes
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, ${column_figures} FROM customers
    UNION ALL BY NAME
    SELECT 'customer_family_members' AS table_name, ${column_figures} FROM customer_family_members
    UNION ALL BY NAME
    SELECT 'customer_addresses' AS table_name, ${column_figures} FROM customer_addresses
    UNION ALL BY NAME
    SELECT 'lab_tests' AS table_name, ${column_figures} FROM lab_tests
    UNION ALL BY NAME
    SELECT 'tests_and_packages_masters' AS table_name, ${column_figures} FROM tests_and_packages_masters
    UNION ALL BY NAME
    SELECT 'promocodes' AS table_name, ${column_figures} FROM promocodes
    UNION ALL BY NAME
    SELECT 'lookups' AS table_name, ${column_figures} FROM lookups
)
SELECT table_name, column_name, 'sound' AS status,
    CASE figures.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(figures.kind) END AS found_type,
    figures.total AS "rows", figures.total - figures.present AS "nulls",
    NULL::VARCHAR AS first_faulty_file
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE figures)
