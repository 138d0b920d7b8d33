SELECT phase, id, booking_date, tests, total_paid_amount
FROM (VALUES ('after_stop', '2025-02-27'), ('after_stop', '2025-02-28'),
    ('after_restart', '2025-02-28'), ('after_restart', '2025-03-01')) phases(phase, booking_date)
JOIN (${report_cells}) USING (booking_date)
