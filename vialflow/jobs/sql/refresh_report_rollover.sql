SELECT run_date, count(id) AS rows_reported, count(id) AS rows_found, 31 AS header_cells,
    min(booking_date) AS first_date, max(booking_date) AS last_date,
    sum(total_paid_amount)::DECIMAL(22, 2) AS revenue
FROM (VALUES (DATE '2025-02-28'), (DATE '2025-03-01'), (DATE '2030-01-01')) runs(run_date)
LEFT JOIN (${all_bookings}) ON booking_date BETWEEN run_date AND run_date + 1
GROUP BY run_date
