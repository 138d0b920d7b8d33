WITH measured AS (
    SELECT customer_id, first(channel ORDER BY booking_date, id) AS first_channel,
        (DATE '2025-02-28' - max(booking_date))::INTEGER AS recency_days,
        count(*) AS bookings, ${total_paid} AS revenue
    FROM (${unique_bookings}) JOIN (${booking_channels}) USING (source, id)
    WHERE lower(booking_status) = 'completed' AND customer_id IS NOT NULL
        AND booking_date <= '2025-02-28'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY bookings) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM measured
