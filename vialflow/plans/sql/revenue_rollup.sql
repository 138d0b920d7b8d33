SELECT (3 - grouping(booking_month) - grouping(city_id) - grouping(lab_id))::INTEGER AS depth,
    booking_month, city_id, lab_id, count(*) AS bookings,
    coalesce(sum(total_actual_amount), 0)::DECIMAL(22, 2) AS actual_amount,
    coalesce(sum(discount_amount), 0)::DECIMAL(22, 2) AS lab_discount,
    coalesce(sum(total_actual_amount - discount_amount), 0)::DECIMAL(22, 2) AS lab_mrp,
    coalesce(sum(promocode_discount_amount), 0)::DECIMAL(22, 2) AS promocode_discount,
    coalesce(sum(redeem_coin), 0)::DECIMAL(22, 2) AS coins_discount,
    ${total_paid} AS revenue,
    coalesce(sum(total_admin_commission), 0)::DECIMAL(22, 2) AS commission
FROM (SELECT *, date_trunc('month', booking_date)::DATE AS booking_month FROM (${all_bookings}))
GROUP BY ROLLUP (booking_month, city_id, lab_id)
HAVING count(*) > 0
