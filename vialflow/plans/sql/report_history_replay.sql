WITH states AS (
    SELECT morning::DATE AS run_date, booking_changes.*
    FROM generate_series(TIMESTAMP '2025-02-01 06:00:00', TIMESTAMP '2025-02-28 06:00:00',
                         INTERVAL 1 DAY) runs(morning)
    JOIN booking_changes ON changed_at <= morning
    QUALIFY row_number() OVER (PARTITION BY morning, id ORDER BY change_id DESC) = 1
)
SELECT run_date, id, booking_date, booking_time, phlebo_id,
    ${stage_label} AS booking_stage, booking_status
FROM states
WHERE op <> 'delete' AND booking_date IN (run_date, run_date + 1)
