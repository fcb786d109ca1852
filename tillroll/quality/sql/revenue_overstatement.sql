-- Each month's revenue in the cleaned view, less its revenue with every order counted once.
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders,
    count(*) FILTER (clean_rows > 1) AS repeated_orders,
    coalesce(sum(clean_gross), 0) - coalesce(sum(order_total_gbp), 0) AS gross_overstated_gbp,
    coalesce(sum(clean_net), 0) - coalesce(sum(net_revenue_gbp), 0) AS net_overstated_gbp
FROM ${net_orders}
JOIN (
    SELECT order_id, count(*) AS clean_rows, sum(order_total_gbp) AS clean_gross,
        sum(net_revenue_gbp) AS clean_net
    FROM ${orders_clean}
    GROUP BY order_id
) USING (order_id)
GROUP BY ALL
