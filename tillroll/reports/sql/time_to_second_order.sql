-- The Kaplan-Meier curve of the days from a customer's first order to the second.
WITH histories AS (
    SELECT acquisition_channel_id, list(order_date ORDER BY order_date) AS dates
    FROM ${customers_dedup}
    JOIN shop_orders USING (customer_id)
    WHERE order_date <= DATE '2025-12-31'
    GROUP BY customer_id, acquisition_channel_id
),
steps AS (
    SELECT acquisition_channel_id,
        coalesce(dates[2], DATE '2025-12-31') - dates[1] AS duration_days,
        sum(count(*)) OVER (PARTITION BY acquisition_channel_id ORDER BY duration_days DESC)
            AS at_risk,
        count(dates[2]) AS repeated, count(*) - count(dates[2]) AS censored
    FROM histories
    GROUP BY 1, 2
)
SELECT *,
    1 - product(1 - repeated / at_risk) OVER (
        PARTITION BY acquisition_channel_id ORDER BY duration_days
    ) AS repeat_probability
FROM steps
