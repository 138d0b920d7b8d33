SELECT source, id, lab_id, total_actual_amount - discount_amount AS lab_mrp,
    (lab_mrp - ifnull(promocode_discount_amount, 0) - ifnull(redeem_coin, 0))::DECIMAL(22, 2)
        AS expected_paid,
    total_paid_amount, (total_paid_amount - expected_paid)::DECIMAL(22, 2) AS difference,
    CASE sign(difference) WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown' END
        AS finding
FROM (${all_bookings})
WHERE difference IS DISTINCT FROM 0
