WITH chosen AS (${all_bookings})
SELECT source, id, category_id, rule_no, channel FROM (${attributed})
