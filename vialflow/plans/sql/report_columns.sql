id, booking_date, booking_time, created_at, slot, mobile_number, customer_gender, customer_age,
booking_by, created_by_name, customer_type, booking_stage, status, booking_status, promocode,
channel, lab_name, city_name, tests, tests_type, phlebo_name, pincode, complete_address,
customer_name, booking_note, total_actual_amount, discount_amount, lab_mrp,
promocode_discount_amount, redeem_coin, total_paid_amount
