-- Orders and revenue per person, merging accounts that share a non-blank email.
SELECT if(email_norm != '', survivor_id, account.customer_id) AS customer_id,
    count(DISTINCT account.customer_id) AS accounts, count(order_id) AS orders,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    coalesce(sum(order_total_gbp), 0) AS gross_revenue_gbp,
    coalesce(sum(net_revenue_gbp), 0) AS net_revenue_gbp
FROM ${email_groups} AS account
LEFT JOIN ${net_orders} USING (customer_id)
GROUP BY 1
