SELECT source, id, address_id, pincode, complete_address
FROM (${described_bookings})
