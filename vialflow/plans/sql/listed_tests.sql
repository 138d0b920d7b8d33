WITH entries AS (
    SELECT source, id, list, min(entry) AS entry
    FROM (UNPIVOT (${detailed_test_rows}) ON test_name, test_type INTO NAME list VALUE entry)
    GROUP BY source, id, list, lower(entry)
)
SELECT source, id,
    string_agg(entry, ', ' ORDER BY lower(entry)) FILTER (list = 'test_name') AS tests,
    string_agg(entry, ', ' ORDER BY lower(entry)) FILTER (list = 'test_type') AS tests_type
FROM entries
GROUP BY source, id
