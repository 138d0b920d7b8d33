WITH lost AS (SELECT * FROM (${unique_bookings}) WHERE ${is_cancelled}),
    kept AS (SELECT * FROM (${unique_bookings}) WHERE NOT ${is_cancelled})
SELECT lost.id, lost.total_paid_amount AS lost_amount, kept.id AS rebooked_id,
    kept.created_at AS rebooked_at, kept.total_paid_amount AS rebooked_amount,
    lost.lab_id <> kept.lab_id AS changed_lab
FROM lost
LEFT JOIN kept ON kept.customer_id = lost.customer_id
    AND kept.family_member_id = lost.family_member_id
    AND kept.created_at > lost.created_at
    AND kept.created_at <= lost.created_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY lost.id ORDER BY kept.created_at, kept.id) = 1
