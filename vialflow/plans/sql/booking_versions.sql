WITH changes AS (
    SELECT *, {day: booking_date, seconds: booking_time, collector: phlebo_id,
               stage: booking_tracking_id, status: booking_status} AS tracked
    FROM (${distinct_changes})
), events AS (
    SELECT * FROM changes
    WINDOW w AS (PARTITION BY id ORDER BY change_id)
    QUALIFY op = 'delete' OR lag(op, 1, 'delete') OVER w = 'delete'
        OR tracked IS DISTINCT FROM lag(tracked) OVER w
), ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY change_id) AS valid_to FROM events
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY change_id))::INTEGER AS version_no,
    change_id, booking_date, booking_time, phlebo_id, booking_tracking_id, booking_status,
    changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended
WHERE op <> 'delete'
