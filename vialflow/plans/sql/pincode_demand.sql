WITH located AS (
    SELECT *, nullif(regexp_extract(replace(pincode, ' ', ''), '\A[0-9]{6}\z'), '') AS area
    FROM (${described_bookings})
), leaders AS (
    SELECT area AS led_area, lab_id AS top_lab_id, count(*) AS lab_rows
    FROM located WHERE lab_id IS NOT NULL GROUP BY area, lab_id
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY lab_rows DESC, lab_id) = 1
)
SELECT area, count(*) AS bookings, count(DISTINCT customer_id) AS customers,
    count(DISTINCT phlebo_id) AS phlebos, ${total_paid} AS revenue,
    top_lab_id, lab_rows / count(*) AS top_lab_share
FROM located LEFT JOIN leaders ON area IS NOT DISTINCT FROM led_area
GROUP BY area, top_lab_id, lab_rows
