-- The published text of the report rows of all dates.
SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT * REPLACE (
        ${duration_text} AS booking_time,
        date_trunc('second', created_at) AS created_at
    )
    FROM (SELECT ${report_columns} FROM (${described_bookings}))
)
