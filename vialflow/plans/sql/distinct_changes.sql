SELECT DISTINCT * FROM booking_changes
