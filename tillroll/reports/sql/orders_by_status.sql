-- Orders per status, ignoring case and accents.
SELECT min(order_status) AS order_status, count(*) AS orders
FROM shop_orders
GROUP BY strip_accents(lower(order_status))
