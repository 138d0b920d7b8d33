SELECT table_name, id, count(*) AS bookings
FROM (
    SELECT unnest(['customers', 'customer_family_members', 'customer_addresses']) AS table_name,
        unnest([customer_id, nullif(family_member_id, 0), address_id]) AS id
    FROM (${all_bookings})
)
GROUP BY ALL
HAVING 500 * count(*) >= (SELECT count(*) FROM (${all_bookings}))
