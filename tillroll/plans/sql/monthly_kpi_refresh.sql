-- The monthly KPIs of the current orders, marking the months that the feed touches.
WITH merged AS MATERIALIZED (SELECT * FROM ${upsert_orders}),
touched AS MATERIALIZED (
    SELECT strftime(order_date, '%Y-%m') AS touched_month
    FROM (SELECT * FROM merged UNION ALL BY NAME SELECT * FROM shop_orders)
    WHERE order_id IN (SELECT order_id FROM order_updates)
)
SELECT *, EXISTS (FROM touched WHERE touched_month IS NOT DISTINCT FROM order_month) AS refreshed
FROM (WITH shop_orders AS (SELECT * FROM merged) SELECT * FROM ${monthly_kpis})
