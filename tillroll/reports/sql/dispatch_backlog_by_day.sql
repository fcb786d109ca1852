-- Each day joined to the orders that are waiting on it.
SELECT calendar_date, count(order_id) AS waiting_orders,
    coalesce(sum(order_total_gbp), 0) AS waiting_value_gbp,
    count(*) FILTER (calendar_date - order_date >= 3) AS overdue_orders
FROM ${order_calendar}
LEFT JOIN (
    SELECT order_id, order_date, order_total_gbp,
        coalesce(min(shipped_date), DATE 'infinity') AS dispatched
    FROM shop_orders
    LEFT JOIN shipments USING (order_id)
    WHERE strip_accents(lower(order_status)) IS DISTINCT FROM 'cancelled'
    GROUP BY ALL
) ON order_date <= calendar_date AND calendar_date < dispatched
GROUP BY calendar_date
