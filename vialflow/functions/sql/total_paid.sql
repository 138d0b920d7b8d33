coalesce(sum(total_paid_amount), 0)::DECIMAL(22, 2)
