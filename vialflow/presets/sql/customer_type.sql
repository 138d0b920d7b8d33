SELECT source, id, booking_admin_type, customer_type
FROM (${described_bookings})
