WITH deciding AS (
    SELECT * FROM booking_changes
    WHERE changed_at > '2025-02-28 15:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)
SELECT * FROM bookings ANTI JOIN deciding USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at, published_at) FROM deciding WHERE op <> 'delete'
