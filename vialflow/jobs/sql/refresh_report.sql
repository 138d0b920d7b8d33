SELECT * FROM (${report_cells}) WHERE booking_date IN ('2025-02-28', '2025-03-01')
