-- An expression over booking_time.
CASE WHEN booking_time >= 0 THEN printf('%02d:%02d - %02d:%02d',
    booking_time // 3600, booking_time // 1800 % 2 * 30,
    (booking_time // 1800 + 1) // 2, (booking_time // 1800 + 1) % 2 * 30) END
