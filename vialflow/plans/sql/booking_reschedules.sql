WITH steps AS (
    SELECT *, lag(phlebo_id) OVER w AS earlier_phlebo,
        row_number() OVER w > 1 AND (booking_date IS DISTINCT FROM lag(booking_date) OVER w
            OR booking_time IS DISTINCT FROM lag(booking_time) OVER w) AS moved
    FROM (${distinct_changes})
    WHERE op <> 'delete'
    WINDOW w AS (PARTITION BY id ORDER BY change_id)
)
SELECT id, count(*) FILTER (moved) AS moves,
    count(earlier_phlebo) FILTER (moved) AS moves_after_assignment,
    first(booking_date ORDER BY change_id) AS first_date,
    last(booking_date ORDER BY change_id) AS last_date,
    (last_date - first_date)::INTEGER AS shift_days,
    last(changed_at ORDER BY change_id) FILTER (moved) AS last_moved_at
FROM steps
GROUP BY id
HAVING moves > 0
