-- DuckDB's levenshtein counts bytes, so other letters are first mapped to the unused capitals.
WITH orphans AS (
    SELECT id AS test_id, title, lower(trim(title, ' ')) AS a FROM lab_tests
    WHERE (test_and_package_id IN (SELECT id FROM tests_and_packages_masters)) IS NOT TRUE
), masters AS (
    SELECT id AS master_id, lower(trim(name, ' ')) AS b FROM tests_and_packages_masters
), pairs AS (
    SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
        ifnull(array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x00-\x7f]')), ''), '')
            AS wide
    FROM orphans JOIN masters ON a <> '' AND b <> '' AND abs(length(a) - length(b)) <= 3
), nearest AS (
    SELECT test_id, master_id,
        levenshtein(translate(a, wide, capitals), translate(b, wide, capitals))::INTEGER AS distance
    FROM pairs
    WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY distance, master_id) = 1
)
SELECT test_id, title, master_id, distance,
    (SELECT count(*) FROM (${all_test_rows}) r WHERE r.test_id = orphans.test_id) AS test_rows
FROM orphans LEFT JOIN nearest USING (test_id)
