-- Each parcel of an existing order with each alert that holds.
SELECT shipment_id, alert, order_id, order_date, shipped_date, delivered_date
FROM (
    SELECT *, unnest([
        if(dispatch_days < 0, 'shipped_before_order', NULL),
        if(transit_days < 0, 'delivered_before_shipped', NULL),
        if(dispatch_days > 3, 'late_dispatch', NULL)
    ]) AS alert
    FROM ${parcel_times}
)
WHERE alert IS NOT NULL
