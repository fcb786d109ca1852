-- Each numbered order row next to the one before it.
SELECT later.customer_id_clean, later.order_id, later.order_date,
    earlier.order_date AS previous_order_date,
    (later.order_date - earlier.order_date)::INT AS days_since_previous_order
FROM ${order_customer_sequence} AS later
JOIN ${order_customer_sequence} AS earlier
    ON later.customer_id_clean IS NOT DISTINCT FROM earlier.customer_id_clean
    AND later.customer_order_sequence = earlier.customer_order_sequence + 1
WHERE earlier.order_date IS NOT NULL
