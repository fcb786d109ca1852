-- Orders above the mean, compared without dividing.
SELECT order_id, customer_id, order_total_gbp
FROM shop_orders
QUALIFY order_total_gbp * count(order_total_gbp) OVER () > sum(order_total_gbp) OVER ()
