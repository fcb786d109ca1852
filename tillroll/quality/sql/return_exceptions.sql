-- Each return of an existing line with each finding that holds.
WITH compared AS (
    SELECT request.*, line.order_id AS line_order_id, line_total_gbp, order_date,
        if(strip_accents(lower(return_status)) = 'refunded', refund_gbp, NULL) AS granted,
        sum(granted) OVER (PARTITION BY order_item_id) AS line_refunds
    FROM order_returns AS request
    JOIN order_items AS line USING (order_item_id)
    LEFT JOIN shop_orders ON shop_orders.order_id = line.order_id
)
SELECT return_id, finding, order_id, order_item_id, refund_gbp
FROM (
    SELECT *, unnest([
        if(order_id != line_order_id, 'other_order', NULL),
        if(return_date < order_date, 'before_order', NULL),
        if(granted > 0 AND line_refunds > line_total_gbp, 'refunds_exceed_line', NULL)
    ]) AS finding
    FROM compared
)
WHERE finding IS NOT NULL
