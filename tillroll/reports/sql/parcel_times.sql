-- Parcels of existing orders, with their days to dispatch and in transit.
SELECT shipments.*, order_date, shipped_date - order_date AS dispatch_days,
    delivered_date - shipped_date AS transit_days
FROM shipments
JOIN shop_orders USING (order_id)
