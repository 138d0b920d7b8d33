-- The rows of a relation called chosen, with all that the report derives from a booking.
-- Ages are taken at the row's age_on.
WITH named AS (
    SELECT kind, id,
        if(kind IN ('phlebos', 'manages'), first_name || ' ' || last_name, name) AS name
    FROM lookups
), people AS (
    SELECT true AS is_holder, id, first_name, last_name, gender, dob FROM customers
    UNION ALL
    SELECT false, id, first_name, last_name, gender, dob FROM customer_family_members
)
SELECT b.*, tests, tests_type, pincode, complete_address,
    ${slot_of_time} AS slot,
    ${customer_type_label} AS customer_type,
    ${stage_label} AS booking_stage,
    ${completed_years} AS customer_age,
    gender AS customer_gender,
    first_name || ' ' || last_name AS customer_name,
    total_actual_amount - discount_amount AS lab_mrp,
    (SELECT mobile_number FROM customers WHERE id = b.customer_id) AS mobile_number,
    (SELECT name FROM named WHERE kind = 'cities' AND id = b.city_id) AS city_name,
    (SELECT name FROM named WHERE kind = 'labs' AND id = b.lab_id) AS lab_name,
    (SELECT name FROM named WHERE kind = 'phlebos' AND id = b.phlebo_id) AS phlebo_name,
    (SELECT name FROM named WHERE kind = 'manages' AND id = b.booking_by_id) AS created_by_name
FROM (${attributed}) b
LEFT JOIN (${listed_tests}) USING (source, id)
LEFT JOIN customer_addresses address ON address.id = b.address_id
LEFT JOIN people patient ON patient.is_holder = (b.family_member_id = 0)
    AND patient.id = if(b.family_member_id = 0, b.customer_id, b.family_member_id)
