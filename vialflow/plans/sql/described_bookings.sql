WITH chosen AS (SELECT *, DATE '2025-02-28' AS age_on FROM (${all_bookings}))
SELECT * FROM (${described})
