WITH deciding AS (
    SELECT * FROM booking_changes
    WHERE changed_at > '2025-02-28 15:00:00' AND changed_at <= '2025-02-28 18:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
), new_state AS (
    SELECT * FROM bookings ANTI JOIN deciding USING (id)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE op <> 'delete'
), a AS (
    SELECT * FROM bookings WHERE booking_date IN (DATE '2025-02-28', DATE '2025-03-01')
), b AS (
    SELECT * FROM new_state WHERE booking_date IN (DATE '2025-02-28', DATE '2025-03-01')
)
SELECT id, 'changed' AS difference, ${differing_columns} AS changed_columns
FROM a JOIN b USING (id) WHERE changed_columns IS NOT NULL
UNION ALL
SELECT id, 'added', NULL FROM b ANTI JOIN a USING (id)
UNION ALL
SELECT id, 'removed', NULL FROM a ANTI JOIN b USING (id)
