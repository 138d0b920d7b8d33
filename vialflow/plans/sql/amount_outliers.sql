WITH kept AS (
    SELECT source, id, lab_id, total_paid_amount FROM (${all_bookings})
    WHERE lab_id IS NOT NULL AND total_paid_amount IS NOT NULL
), quartiles AS (
    SELECT lab_id, list_sort(list(total_paid_amount))[(count(*) + 3) // 4] AS q1,
        list_sort(list(total_paid_amount))[(3 * count(*) + 3) // 4] AS q3
    FROM kept GROUP BY lab_id
)
SELECT *, if(total_paid_amount > q3, 'high', 'low') AS side
FROM kept JOIN quartiles USING (lab_id)
WHERE total_paid_amount NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
