SELECT source, b.id, family_member_id, first_name || ' ' || last_name AS relative_name,
    gender AS relative_gender, dob AS relative_dob
FROM (${all_bookings}) b
LEFT JOIN customer_family_members member ON member.id = nullif(family_member_id, 0)
