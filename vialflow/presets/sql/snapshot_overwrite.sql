SELECT * FROM bookings
