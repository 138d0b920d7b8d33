WITH placed AS (
    SELECT source, id, city_id, city_name, count(*) OVER (PARTITION BY city_id) AS city_rows
    FROM (${described_bookings})
), named AS (
    SELECT DISTINCT source, id, lower(test_name) AS test_name FROM (${detailed_test_rows})
    WHERE test_name <> ''
)
SELECT city_id,
    (row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, test_name))::INTEGER AS place,
    city_name, test_name, count(*) AS bookings, count(*) / city_rows AS booking_share
FROM placed JOIN named USING (source, id)
GROUP BY city_id, city_name, city_rows, test_name
QUALIFY place <= 10
