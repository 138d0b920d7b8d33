SELECT source, id,
    concat(phlebo_id) AS phlebo_id, concat(booking_date) AS booking_date,
    concat(booking_note) AS booking_note, concat(redeem_coin) AS redeem_coin
FROM (${described_bookings})
