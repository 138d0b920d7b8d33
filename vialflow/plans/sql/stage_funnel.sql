WITH stages AS (
    SELECT booking_tracking_id::INTEGER AS stage, ${stage_label} AS booking_stage
    FROM generate_series(1, 9) codes(booking_tracking_id)
)
SELECT lab_id, stage, booking_stage,
    count(*) FILTER (booking_tracking_id >= stage) AS reached,
    count(*) FILTER (booking_tracking_id = stage) AS at_stage,
    count(*) FILTER (booking_tracking_id = stage AND ${is_cancelled}) AS cancelled,
    count(*) FILTER (booking_tracking_id = stage AND NOT ${is_cancelled}
        AND booking_date < '2025-02-28' AND stage < 9) AS overdue,
    reached / count(*) AS reached_share
FROM (${all_bookings}) JOIN stages ON booking_tracking_id BETWEEN 1 AND 9
GROUP BY lab_id, stage, booking_stage
