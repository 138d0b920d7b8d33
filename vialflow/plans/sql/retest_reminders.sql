WITH visits AS (
    SELECT DISTINCT customer_id, family_member_id, master_id, booking_date
    FROM (${unique_bookings}) JOIN (${booking_masters}) USING (source, id)
    WHERE customer_id IS NOT NULL AND family_member_id IS NOT NULL AND booking_date IS NOT NULL
        AND NOT ${is_cancelled}
), gaps AS (
    SELECT *, booking_date - lag(booking_date) OVER (
        PARTITION BY customer_id, family_member_id, master_id ORDER BY booking_date) AS gap
    FROM visits
)
SELECT customer_id, family_member_id, master_id, mobile_number, count(*) AS visits,
    max(booking_date) AS last_date,
    (list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2])::INTEGER AS usual_gap_days,
    last_date + usual_gap_days AS due_date
FROM gaps LEFT JOIN customers ON id = customer_id
GROUP BY customer_id, family_member_id, master_id, mobile_number
HAVING count(*) >= 3 AND due_date <= '2025-02-28'
