WITH chosen AS (
    SELECT *, DATE '2025-03-01' AS age_on
    FROM (
        SELECT 'live' AS source, * FROM (${merge_booking_changes})
        UNION ALL BY NAME
        SELECT 'history' AS source, * FROM history_bookings
    )
    WHERE booking_date IN (DATE '2025-03-01', DATE '2025-03-02')
)
SELECT source, ${report_columns} FROM (${described})
