SELECT source, b.id, lab_branch_id, kind IS NOT NULL AS branch_known
FROM (${all_bookings}) b
LEFT JOIN lookups ON kind = 'labs_branches' AND lookups.id = lab_branch_id
