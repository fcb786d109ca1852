-- Each order's newest version from the feed, or else the stored order.
WITH newest AS (
    SELECT *
    FROM order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT * EXCLUDE (update_id, updated_at, received_at), update_id AS last_update_id,
    if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS merge_action
FROM newest
UNION ALL
SELECT *, NULL, 'kept' FROM shop_orders ANTI JOIN newest USING (order_id)
