SELECT source, id, booking_date, strftime(booking_date, '%Y-%m-%d') AS cell
FROM (${described_bookings})
