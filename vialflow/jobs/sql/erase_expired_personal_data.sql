WITH judged AS (
    SELECT *, coalesce(source = 'history' AND booking_date < DATE '2024-02-28', false) AS expired
    FROM (${all_bookings})
), uses AS (
    SELECT 'customers' AS table_name, customer_id AS id, expired FROM judged
    UNION ALL SELECT 'customer_family_members', nullif(family_member_id, 0), expired FROM judged
    UNION ALL SELECT 'customer_addresses', address_id, expired FROM judged
), people AS (
    SELECT 'customers' AS table_name, id, list_count([*COLUMNS(*)]) AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNION ALL SELECT 'customer_family_members', id, list_count([*COLUMNS(*)])
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_family_members)
    UNION ALL SELECT 'customer_addresses', id, list_count([*COLUMNS(*)])
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_addresses)
), archive AS (
    SELECT id::BIGINT AS id, list_count([*COLUMNS(*)]) AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM history_bookings)
)
SELECT people.table_name, people.id::BIGINT AS id, coalesce(bool_and(expired), false) AS erased,
    if(erased, 1, any_value(cells))::INTEGER AS filled_cells
FROM people LEFT JOIN uses ON uses.table_name = people.table_name AND uses.id = people.id::BIGINT
GROUP BY people.table_name, people.id
UNION ALL
SELECT 'history_bookings', id, expired, (cells - (expired AND booking_note IS NOT NULL)::INT)::INT
FROM archive JOIN judged USING (id)
WHERE source = 'history'
