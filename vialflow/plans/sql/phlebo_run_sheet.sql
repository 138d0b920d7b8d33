SELECT id, phlebo_id, phlebo_name, booking_date, booking_time,
    (row_number() OVER w)::INTEGER AS visit_no, pincode,
    booking_time - lag(booking_time) OVER w AS gap_seconds,
    (gap_seconds < 1800) IS TRUE AND (address_id = lag(address_id) OVER w) IS NOT TRUE AS clash
FROM (${described_bookings}) SEMI JOIN (${unique_bookings}) USING (source, id)
WHERE phlebo_id IS NOT NULL AND booking_date IS NOT NULL AND booking_time IS NOT NULL
    AND NOT ${is_cancelled}
WINDOW w AS (PARTITION BY phlebo_id, booking_date ORDER BY booking_time, id)
