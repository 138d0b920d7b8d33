SELECT date_trunc('month', created_at)::DATE AS created_month, booking_by_id, created_by_name,
    count(*) AS bookings, count(*) FILTER (${is_cancelled}) AS cancelled,
    coalesce(sum(total_paid_amount) FILTER (NOT ${is_cancelled}), 0)::DECIMAL(22, 2) AS revenue,
    (rank() OVER (PARTITION BY created_month ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM (${described_bookings})
WHERE lower(booking_by) = 'admin' AND booking_by_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY created_month, booking_by_id, created_by_name
