WITH arrivals AS (
    SELECT *, epoch(date_trunc('second', changed_at) - booking_date::TIMESTAMP)::BIGINT
        - booking_time // 1800 * 1800 AS delay
    FROM booking_changes
    WHERE booking_tracking_id = 4 AND op <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id) = 1
)
SELECT phlebo_id, first_name || ' ' || last_name AS phlebo_name, count(*) AS arrivals,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 1799) AS in_slot,
    count(*) FILTER (delay >= 1800) AS late,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay
FROM arrivals LEFT JOIN lookups ON kind = 'phlebos' AND lookups.id = phlebo_id
WHERE phlebo_id IS NOT NULL AND booking_date IS NOT NULL AND booking_time >= 0
GROUP BY ALL
