-- An expression over booking_tracking_id.
CASE booking_tracking_id
    WHEN 1 THEN 'Order Placed'
    WHEN 2 THEN 'Phlebotomist Assigned'
    WHEN 3 THEN 'Phlebotomist On The Way'
    WHEN 4 THEN 'Phlebotomist Reached at Destination'
    WHEN 5 THEN 'Phlebotomist Collection Received'
    WHEN 6 THEN 'Phlebotomist Sample Submitted'
    WHEN 7 THEN 'Reports Preparing'
    WHEN 8 THEN 'Reports Submitted'
    WHEN 9 THEN 'Order Completed'
END
