WITH chosen AS (
    SELECT 'live' AS source, *, DATE '2025-02-28' AS age_on
    FROM (${merge_booking_changes})
    WHERE booking_date IN (DATE '2025-02-28', DATE '2025-03-01')
)
SELECT ${report_columns} FROM (${described})
