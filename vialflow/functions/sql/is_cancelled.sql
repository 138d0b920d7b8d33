coalesce(lower(booking_status) = 'cancelled', false)
