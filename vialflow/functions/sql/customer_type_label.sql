-- An expression over booking_admin_type.
CASE booking_admin_type
    WHEN 1 THEN 'P1 - Platform New'
    WHEN 2 THEN 'P2 - Platform Repeat'
    WHEN 3 THEN 'L1 - Lab New'
    WHEN 4 THEN 'L2 - Lab Repeat'
    WHEN 5 THEN 'C - Corporate Lead'
END
