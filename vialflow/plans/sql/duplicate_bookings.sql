SELECT id, first_value(id) OVER (visit ORDER BY created_at NULLS LAST, id) AS kept_id,
    count(*) OVER visit AS group_size, booking_date, total_paid_amount
FROM (${unique_bookings})
WHERE customer_id IS NOT NULL AND family_member_id IS NOT NULL AND booking_date IS NOT NULL
    AND booking_time >= 0 AND NOT ${is_cancelled}
WINDOW visit AS (PARTITION BY customer_id, family_member_id, booking_date, booking_time // 1800)
QUALIFY id <> kept_id
