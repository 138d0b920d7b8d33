SELECT id, min(changed_at) FILTER (op = 'insert') AS placed_at,
    min(changed_at) FILTER (phlebo_id IS NOT NULL OR ${is_cancelled} OR op = 'delete')
        AS resolved_at,
    resolved_at IS NULL AS is_open
FROM booking_changes
GROUP BY id
HAVING placed_at + INTERVAL 1 HOUR < (SELECT max(changed_at) FROM booking_changes)
    AND (resolved_at IS NULL OR resolved_at > placed_at + INTERVAL 1 HOUR)
