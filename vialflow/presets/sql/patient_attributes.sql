SELECT source, id,
    family_member_id, customer_name AS patient_name, customer_gender AS patient_gender,
    customer_age AS age
FROM (${described_bookings})
