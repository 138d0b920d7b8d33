SELECT ${report_columns}
FROM (${described_bookings})
