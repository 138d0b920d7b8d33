SELECT source, b.id, customer_id, mobile_number,
    first_name || ' ' || last_name AS holder_name,
    gender AS holder_gender, dob AS holder_dob
FROM (${all_bookings}) b LEFT JOIN customers holder ON holder.id = customer_id
