${all_bookings}
