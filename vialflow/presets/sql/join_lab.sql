SELECT source, id, lab_id, lab_name
FROM (${described_bookings})
