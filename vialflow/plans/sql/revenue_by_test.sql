WITH booked AS (
    SELECT DISTINCT source, id, test_id, master_id FROM (${detailed_test_rows})
    WHERE test_id IS NOT NULL
), shares AS (
    SELECT source, id, master_id, (ifnull(total_paid_amount, 0) * 100)::BIGINT AS paid,
        paid // count(*) OVER booking
            + if(row_number() OVER (booking ORDER BY test_id) = 1, paid % count(*) OVER booking, 0)
            AS cents
    FROM (${all_bookings}) LEFT JOIN booked USING (source, id)
    WINDOW booking AS (PARTITION BY source, id)
)
SELECT master_id, (SELECT name FROM tests_and_packages_masters WHERE id = master_id) AS master_name,
    count(DISTINCT (source, id)) AS bookings,
    (sum(cents)::DECIMAL(22, 0) * 0.01)::DECIMAL(22, 2) AS revenue
FROM shares
GROUP BY master_id
