SELECT date_trunc('hour', changed_at) AS hour_start, city_id, count(*) AS bookings,
    count(nullif(promocode, '')) AS with_promocode, ${total_paid} AS booked_amount
FROM (${distinct_changes})
WHERE op = 'insert'
GROUP BY ALL
