-- The four columns by which reports list an order.
SELECT order_id, customer_id, order_date, order_total_gbp FROM shop_orders
