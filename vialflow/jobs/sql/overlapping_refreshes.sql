SELECT phase, runs_succeeded, id, booking_date, tests, total_paid_amount
FROM (VALUES ('both_held', 1, DATE '2025-02-26'), ('newer_done', 2, DATE '2025-02-28'),
    ('older_done', 2, DATE '2025-02-28')) phases(phase, runs_succeeded, shown)
JOIN (${report_cells}) ON booking_date IN (shown::VARCHAR, (shown + 1)::VARCHAR)
