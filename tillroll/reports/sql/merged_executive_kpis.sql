-- The executive KPIs after moving each order to the survivor of its account's non-blank email.
WITH moved AS (
    SELECT shop_orders.* REPLACE (
        if(email_norm != '', survivor_id, shop_orders.customer_id) AS customer_id
    )
    FROM shop_orders
    LEFT JOIN ${email_groups} AS account ON account.customer_id = shop_orders.customer_id
)
SELECT * FROM (WITH shop_orders AS (SELECT * FROM moved) SELECT * FROM ${executive_kpis})
