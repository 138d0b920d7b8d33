WITH chosen AS (
    SELECT 'live' AS source, *, booking_date AS age_on
    FROM (${distinct_changes}) WHERE op = 'insert'
)
SELECT change_id, id, booking_date, slot, customer_name, mobile_number, pincode, city_name,
    lab_name, customer_type, channel
FROM (${described})
