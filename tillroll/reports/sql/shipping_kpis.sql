-- Mean lags and the share of parcels dispatched after more than three days.
SELECT round(sum(dispatch_days) * 1000 // count(dispatch_days) * 0.001, 2) AS avg_days_to_ship,
    round(sum(transit_days) * 1000 // count(transit_days) * 0.001, 2) AS avg_days_in_transit,
    round(count(*) FILTER (dispatch_days > 3) * 100000 // nullif(count(*), 0) * 0.00001, 4)
        AS late_dispatch_rate
FROM ${parcel_times}
