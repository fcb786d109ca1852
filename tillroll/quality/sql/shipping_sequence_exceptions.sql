-- Parcels with a negative dispatch lag or a negative transit time.
SELECT shipment_id, order_id, order_date, shipped_date, delivered_date
FROM ${parcel_times}
WHERE dispatch_days < 0 OR transit_days < 0
