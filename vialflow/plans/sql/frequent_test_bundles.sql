WITH RECURSIVE booked AS (
    ${booking_masters}
), baskets AS (
    SELECT count(DISTINCT (source, id)) FROM booked
), occurrences(source, id, members) AS (
    SELECT source, id, [master_id] FROM booked
    UNION ALL
    SELECT source, id, list_append(members, master_id)
    FROM occurrences JOIN booked USING (source, id)
    WHERE master_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, master_id) >= greatest(5, (FROM baskets) / 1000)
)
SELECT array_to_string(members, ',') AS bundle, len(members)::INTEGER AS bundle_size,
    count(*) AS bookings, count(*) / (FROM baskets) AS support
FROM occurrences
WHERE len(members) >= 2
GROUP BY members
