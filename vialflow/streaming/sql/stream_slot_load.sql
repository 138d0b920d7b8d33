WITH states AS (
    SELECT * FROM booking_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)
SELECT city_id, booking_date, ${slot_of_time} AS slot, count(*) AS visits,
    count(*) - count(phlebo_id) AS unassigned
FROM states
WHERE op <> 'delete' AND NOT ${is_cancelled} AND booking_date IS NOT NULL
GROUP BY ALL
