-- An expression over two booking rows, a and b.
nullif(concat_ws(',',
    if(a.address_id IS DISTINCT FROM b.address_id, 'address_id', NULL),
    if(a.booking_admin_type IS DISTINCT FROM b.booking_admin_type, 'booking_admin_type', NULL),
    if(a.booking_by IS DISTINCT FROM b.booking_by, 'booking_by', NULL),
    if(a.booking_by_id IS DISTINCT FROM b.booking_by_id, 'booking_by_id', NULL),
    if(a.booking_date IS DISTINCT FROM b.booking_date, 'booking_date', NULL),
    if(a.booking_note IS DISTINCT FROM b.booking_note, 'booking_note', NULL),
    if(a.booking_status IS DISTINCT FROM b.booking_status, 'booking_status', NULL),
    if(a.booking_time IS DISTINCT FROM b.booking_time, 'booking_time', NULL),
    if(a.booking_tracking_id IS DISTINCT FROM b.booking_tracking_id, 'booking_tracking_id', NULL),
    if(a.city_id IS DISTINCT FROM b.city_id, 'city_id', NULL),
    if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL),
    if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
    if(a.discount_amount IS DISTINCT FROM b.discount_amount, 'discount_amount', NULL),
    if(a.family_member_id IS DISTINCT FROM b.family_member_id, 'family_member_id', NULL),
    if(a.fixed_admin_commission IS DISTINCT FROM b.fixed_admin_commission,
       'fixed_admin_commission', NULL),
    if(a.lab_branch_id IS DISTINCT FROM b.lab_branch_id, 'lab_branch_id', NULL),
    if(a.lab_id IS DISTINCT FROM b.lab_id, 'lab_id', NULL),
    if(a.phlebo_id IS DISTINCT FROM b.phlebo_id, 'phlebo_id', NULL),
    if(a.promocode IS DISTINCT FROM b.promocode, 'promocode', NULL),
    if(a.promocode_discount_amount IS DISTINCT FROM b.promocode_discount_amount,
       'promocode_discount_amount', NULL),
    if(a.redeem_coin IS DISTINCT FROM b.redeem_coin, 'redeem_coin', NULL),
    if(a.status IS DISTINCT FROM b.status, 'status', NULL),
    if(a.total_actual_amount IS DISTINCT FROM b.total_actual_amount, 'total_actual_amount', NULL),
    if(a.total_admin_commission IS DISTINCT FROM b.total_admin_commission,
       'total_admin_commission', NULL),
    if(a.total_paid_amount IS DISTINCT FROM b.total_paid_amount, 'total_paid_amount', NULL)
), '')
