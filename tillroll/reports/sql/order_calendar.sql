-- Every day from the first order date to the last.
SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
    AS calendar_date
FROM shop_orders
