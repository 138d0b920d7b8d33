WITH months AS (
    SELECT date_trunc('month', booking_date)::DATE AS booking_month, channel,
        count(*) AS bookings, count(DISTINCT customer_id) AS customers,
        coalesce(sum(promocode_discount_amount), 0)::DECIMAL(22, 2) AS promocode_discount,
        ${total_paid} AS revenue
    FROM (${described_bookings})
    WHERE booking_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    this.revenue / nullif(sum(this.revenue) OVER (PARTITION BY this.booking_month), 0)
        AS revenue_share,
    (this.revenue - earlier.revenue)::DECIMAL(22, 2) AS revenue_change
FROM months this
LEFT JOIN months earlier ON earlier.channel IS NOT DISTINCT FROM this.channel
    AND earlier.booking_month = this.booking_month - INTERVAL 1 MONTH
