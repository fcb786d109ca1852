-- Each order with any of six flags.
WITH flagged AS (
    SELECT order_id, customer_id, order_date, order_total_gbp,
        if(order_id IN (SELECT order_id FROM ${orders_above_percentile}), 1, 0) AS high_value_flag,
        if(count(*) OVER (PARTITION BY customer_id, order_date, order_total_gbp) > 1, 1, 0)
            AS duplicate_flag,
        max(refund_mismatch_flag) AS refund_mismatch_flag,
        max(negative_ship_lag_flag) AS negative_ship_lag_flag,
        max(delivery_sequence_flag) AS delivery_sequence_flag,
        max(cancelled_but_paid_flag) AS cancelled_but_paid_flag
    FROM ${order_quality_flags}
    GROUP BY order_id, customer_id, order_date, order_total_gbp
)
SELECT * FROM flagged WHERE greatest(*COLUMNS('_flag$')) = 1
