WITH starts AS (
    SELECT * FROM (${distinct_changes})
    WHERE op <> 'delete' AND booking_tracking_id BETWEEN 1 AND 9
    QUALIFY booking_tracking_id
        IS DISTINCT FROM lag(booking_tracking_id) OVER (PARTITION BY id ORDER BY change_id)
), spells AS (
    SELECT lab_id, booking_tracking_id AS stage,
        epoch(date_trunc('second', lead(changed_at) OVER (PARTITION BY id ORDER BY change_id))
            - date_trunc('second', changed_at))::BIGINT AS seconds
    FROM starts
)
SELECT lab_id, stage, count(*) AS spells, avg(seconds) AS mean_seconds,
    list_sort(list(seconds))[(count(*) + 1) // 2] AS p50_seconds,
    list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM spells
WHERE seconds IS NOT NULL
GROUP BY lab_id, stage
