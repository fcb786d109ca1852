-- Raw orders and their totals per month.
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders,
    sum(order_total_gbp) AS gross_revenue_gbp
FROM shop_orders
GROUP BY ALL
