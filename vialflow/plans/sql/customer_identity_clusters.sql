WITH RECURSIVE cleaned AS (
    SELECT id, dob, right(regexp_replace(mobile_number, '[^0-9]', '', 'g'), 10) AS phone,
        lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS family
    FROM customers
), identities AS (
    SELECT id, [phone] AS identity FROM cleaned
    WHERE length(phone) = 10 AND phone <> repeat(phone[1], 10)
    UNION ALL
    SELECT id, [given, family, dob::VARCHAR] FROM cleaned
    WHERE given <> '' AND family <> '' AND dob NOT IN (DATE '1900-01-01', DATE '1970-01-01')
), reachable(customer_id, other) AS (
    SELECT id, id FROM customers
    UNION
    SELECT customer_id, b.id
    FROM reachable JOIN identities a ON a.id = other JOIN identities b USING (identity)
), booked AS (
    SELECT customer_id AS other, count(*) AS n FROM (${all_bookings}) GROUP BY ALL
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size,
    coalesce(sum(n), 0)::BIGINT AS cluster_bookings
FROM reachable LEFT JOIN booked USING (other)
GROUP BY customer_id
