-- The rows of a relation called chosen, with their channel.
SELECT chosen.*, category_id, category_name,
    coalesce(if(category_id IS NULL, list_position([
        lower(booking_by) = 'customer',
        lower(booking_by) = 'lab' AND total_admin_commission = fixed_admin_commission,
        lower(booking_by) = 'admin' AND total_admin_commission = fixed_admin_commission,
        lower(booking_by) = 'admin'
    ], true), NULL), 5) AS rule_no,
    ['Organic Lead', 'Lab Lead', 'Lab Lead by Admin', 'Organic Lead by Admin',
     category_name][rule_no] AS channel
FROM chosen LEFT JOIN (${promo_categories}) ON code = lower(promocode)
