WITH booked AS (
    SELECT *, count(*) OVER (PARTITION BY master_id) AS n FROM (${booking_masters})
)
SELECT a.master_id AS master_a, b.master_id AS master_b, count(*) AS bookings,
    count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
    count(*) * (SELECT count(DISTINCT (source, id)) FROM booked) / (a.n * b.n) AS lift
FROM booked a JOIN booked b USING (source, id)
WHERE a.master_id < b.master_id
GROUP BY a.master_id, b.master_id, a.n, b.n
HAVING count(*) >= 3
