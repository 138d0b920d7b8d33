${upcoming_bookings}
