WITH a AS (
    SELECT * FROM booking_changes
    WHERE changed_at <= '2025-02-28 15:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)
SELECT id, change_id, 'different' AS finding, ${differing_columns} AS differing_columns
FROM a JOIN bookings b USING (id) WHERE op <> 'delete' AND differing_columns IS NOT NULL
UNION ALL
SELECT id, change_id, 'missing', NULL FROM a ANTI JOIN bookings USING (id) WHERE op <> 'delete'
UNION ALL
SELECT id, change_id, 'not_deleted', NULL FROM a SEMI JOIN bookings USING (id) WHERE op = 'delete'
