SELECT source, id, total_actual_amount, discount_amount, lab_mrp
FROM (${described_bookings})
