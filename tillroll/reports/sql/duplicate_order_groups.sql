-- Groups of orders with the same customer, day and total.
SELECT customer_id, order_date, order_total_gbp, count(*) AS duplicate_count,
    min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM shop_orders
GROUP BY ALL
HAVING first_order_id < last_order_id
