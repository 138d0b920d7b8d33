WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY family_member_id, customer_id) AS from_account
    FROM (${described_bookings}) SEMI JOIN (${unique_bookings}) USING (source, id)
    WHERE customer_id IS NOT NULL AND family_member_id <> 0
)
SELECT family_member_id, customer_name AS member_name, count(DISTINCT customer_id) AS accounts,
    count(*) AS bookings,
    first(customer_id ORDER BY from_account DESC, customer_id) AS main_customer_id,
    count(*) - max(from_account) AS foreign_bookings
FROM kept
GROUP BY ALL
HAVING accounts >= 2
