SELECT id, dob, ${completed_years} AS age
FROM (SELECT *, DATE '2025-02-28' AS age_on FROM customers)
