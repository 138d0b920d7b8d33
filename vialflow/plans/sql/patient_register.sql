SELECT customer_id, family_member_id, customer_name AS patient_name, customer_gender AS gender,
    customer_age AS age, mobile_number, count(*) AS bookings,
    min(booking_date) AS first_date, max(booking_date) AS last_date,
    first(pincode ORDER BY booking_date DESC NULLS LAST, id DESC) AS pincode
FROM (${described_bookings}) SEMI JOIN (${unique_bookings}) USING (source, id)
WHERE customer_id IS NOT NULL AND family_member_id IS NOT NULL
GROUP BY ALL
