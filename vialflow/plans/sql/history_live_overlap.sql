WITH compared AS (
    SELECT a.id, ${differing_columns} AS differing_columns,
        a.total_paid_amount AS live_paid, b.total_paid_amount AS history_paid,
        list_distinct(ARRAY(SELECT test_id FROM booking_tests WHERE booking_id = a.id)) AS live,
        list_distinct(ARRAY(SELECT test_id FROM history_booking_tests WHERE booking_id = a.id))
            AS history
    FROM bookings a JOIN history_bookings b ON a.id = b.id
)
SELECT id, differing_columns, len(list_intersect(live, history)) AS tests_in_both,
    len(live) - len(list_intersect(live, history)) AS tests_live_only,
    len(history) - len(list_intersect(live, history)) AS tests_history_only,
    live_paid, history_paid
FROM compared
