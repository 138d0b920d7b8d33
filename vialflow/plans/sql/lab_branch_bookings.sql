SELECT lab_id, lab_branch_id, lab_name,
    (lab_branch_id IN (SELECT id FROM lookups WHERE kind = 'labs_branches')) IS TRUE
        AS branch_known,
    count(*) AS bookings, count(DISTINCT customer_id) AS customers, ${total_paid} AS revenue
FROM (${described_bookings})
GROUP BY lab_id, lab_branch_id, lab_name
