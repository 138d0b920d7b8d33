WITH judged AS (
    SELECT source, id, nullif(concat_ws(',',
        if(booking_date IS NULL, 'no_date', NULL),
        if(booking_time BETWEEN 0 AND 86399, NULL, 'bad_time'),
        if(customer_id IS NULL OR family_member_id IS NULL, 'no_patient', NULL),
        if(booking_admin_type BETWEEN 1 AND 5, NULL, 'bad_type'),
        if(booking_tracking_id BETWEEN 1 AND 9, NULL, 'bad_stage'),
        if(total_actual_amount + discount_amount + total_paid_amount IS NULL, 'no_amount', NULL),
        if(discount_amount > total_actual_amount, 'negative_mrp', NULL),
        if(total_paid_amount < 0, 'negative_paid', NULL)
    ), '') AS failed_rules
    FROM (${all_bookings})
)
SELECT source, id, failed_rules IS NULL AS is_valid, failed_rules FROM judged
