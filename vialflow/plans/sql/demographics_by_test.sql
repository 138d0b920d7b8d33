WITH patients AS (
    SELECT source, b.id, customer_id, family_member_id,
        nullif(lower(customer_gender), '') AS gender,
        CASE WHEN if(family_member_id = 0, holder.dob, member.dob) <= '2025-02-28'
            THEN (customer_age // 10 * 10)::INTEGER END AS age_band
    FROM (${described_bookings}) b
    LEFT JOIN customers holder ON holder.id = customer_id
    LEFT JOIN customer_family_members member ON member.id = family_member_id
)
SELECT master_id, gender, age_band, count(*) AS bookings,
    count(DISTINCT customer_id || '/' || family_member_id) AS patients
FROM patients JOIN (${booking_masters}) USING (source, id)
GROUP BY ALL
