-- The monthly KPIs over the orders, payments and shipments that the CSV load accepts.
WITH loaded AS MATERIALIZED (
    SELECT target_table, list(field ORDER BY place) AS fields
    FROM ${csv_fields}
    WHERE line_id IN (SELECT line_id FROM ${load_csv_export} WHERE outcome = 'loaded')
    GROUP BY line_id, target_table
),
shop_orders AS (
    SELECT try_cast(fields[1] AS BIGINT) AS order_id, try_cast(fields[2] AS BIGINT) AS customer_id,
        try_cast(fields[3] AS DATE) AS order_date, fields[4] AS order_status,
        fields[5] AS channel_id, fields[6] AS ship_city, fields[7] AS ship_region,
        fields[8] AS total_units, fields[9] AS subtotal_gbp, fields[10] AS discount_gbp,
        fields[11] AS shipping_fee_gbp, try_cast(fields[12] AS DECIMAL(12, 2)) AS order_total_gbp
    FROM loaded
    WHERE target_table = 'shop_orders'
),
payments AS (
    SELECT try_cast(fields[2] AS BIGINT) AS order_id, fields[5] AS payment_status,
        try_cast(fields[6] AS DECIMAL(12, 2)) AS amount_paid_gbp,
        try_cast(fields[7] AS DECIMAL(12, 2)) AS refund_amount_gbp
    FROM loaded
    WHERE target_table = 'payments'
),
shipments AS (
    SELECT try_cast(fields[2] AS BIGINT) AS order_id, try_cast(fields[4] AS DATE) AS shipped_date,
        try_cast(fields[5] AS DATE) AS delivered_date
    FROM loaded
    WHERE target_table = 'shipments'
)
SELECT * FROM ${monthly_kpis}
