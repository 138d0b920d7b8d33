-- The release, with each patient's ids in the place of their token.
WITH chosen AS (
    SELECT *, DATE '2025-02-28' AS age_on FROM (${unique_bookings})
), listed AS (
    SELECT *, customer_id || '/' || family_member_id AS patient FROM (${described})
), patients AS (
    SELECT patient, city_id, nullif(lower(customer_gender), '') AS gender,
        CASE WHEN if(family_member_id = 0, holder.dob, member.dob) <= age_on
            THEN (customer_age // 10 * 10)::INTEGER END AS age_band
    FROM listed
    LEFT JOIN customers holder ON holder.id = customer_id
    LEFT JOIN customer_family_members member ON member.id = family_member_id
    WHERE patient IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient ORDER BY booking_date DESC NULLS LAST, listed.id DESC) = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY city_id, gender, age_band) >= 5 AS is_common FROM patients
), judged AS (
    SELECT *, CASE WHEN is_common THEN 'none'
        WHEN count(*) OVER (PARTITION BY is_common, gender, age_band) >= 5 THEN 'city' END AS withheld
    FROM sized
)
SELECT patient, coalesce(withheld, 'all') AS withheld,
    if(is_common, judged.city_id, NULL) AS city_id,
    if(judged.withheld IS NULL, NULL, gender) AS gender,
    if(judged.withheld IS NULL, NULL, age_band) AS age_band,
    date_trunc('month', booking_date)::DATE AS booking_month, channel, tests, total_paid_amount
FROM listed LEFT JOIN judged USING (patient)
