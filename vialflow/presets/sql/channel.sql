SELECT source, id, booking_by, promocode, total_admin_commission, fixed_admin_commission, channel
FROM (${described_bookings})
