WITH cells AS (
    SELECT id::BIGINT AS id, unnest(range(1, 32))::INTEGER AS column_no,
        unnest(['Booking Id', 'Booking Date', 'Booking Time', 'Created Date', 'Booking Slot',
            'Mobile Number', 'Gender', 'Age', 'Booking By', 'Created by Name', 'Customer Type',
            'Booking Stage', 'Status', 'Booking Status', 'Promocode', 'Channel', 'Lab', 'City',
            'Tests', 'Tests Type', 'Phlebo Name', 'Pincode', 'Complete Address', 'Customer Name',
            'Booking Note', 'Actual Amount', 'Lab Discount', 'Lab MRP', 'Promocode Discount',
            'Coins Discount', 'Revenue']) AS header,
        unnest(line) AS cell
    FROM (SELECT id, [*COLUMNS(*)] AS line FROM (${refresh_report}))
)
SELECT id, column_no, header,
    CASE WHEN cell = '' THEN 'blank'
        WHEN header IN ('Booking Id', 'Age') OR column_no >= 26 THEN 'number'
        ELSE 'text' END AS cell_type,
    if(cell_type = 'number', cell, NULL)::DECIMAL(22, 2) AS number_value,
    if(cell_type = 'text', cell, NULL) AS text_value
FROM cells
