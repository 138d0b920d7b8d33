SELECT change_id, id, op, changed_at,
    epoch(date_trunc('second', published_at) - date_trunc('second', changed_at))::BIGINT
        AS lag_seconds,
    lag_seconds > 3600 AS is_late
FROM (${distinct_changes})
WHERE op IN ('insert', 'update', 'delete')
