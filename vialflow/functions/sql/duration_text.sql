-- An expression over booking_time.
CASE abs(floor(booking_time / 86400))
    WHEN 0 THEN ''
    WHEN 1 THEN floor(booking_time / 86400)::BIGINT || ' day, '
    ELSE floor(booking_time / 86400)::BIGINT || ' days, '
END || strftime(make_timestamp(booking_time % 86400 * 1000000), '%-H:%M:%S')
