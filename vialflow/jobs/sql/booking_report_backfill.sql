WITH chosen AS (
    SELECT *, booking_date AS age_on FROM (${all_bookings}) WHERE booking_date IS NOT NULL
)
SELECT source, ${report_columns} FROM (${described})
