-- Lateness and transit percentiles per carrier and service.
WITH parcels AS (
    SELECT dispatch_days, transit_days,
        min(trim(carrier)) OVER (PARTITION BY strip_accents(lower(trim(carrier)))) AS carrier,
        min(trim(delivery_service)) OVER (PARTITION BY strip_accents(lower(trim(delivery_service))))
            AS delivery_service
    FROM ${parcel_times}
),
offers AS (
    SELECT carrier, delivery_service, count(*) AS shipments,
        round(count(*) FILTER (dispatch_days > 3) * 100000 // count(*) * 0.00001, 4)
            AS late_dispatch_rate,
        count(*) FILTER (transit_days >= 0) AS timed_shipments,
        list(transit_days ORDER BY transit_days) FILTER (transit_days >= 0) AS transits
    FROM parcels
    GROUP BY ALL
)
SELECT * EXCLUDE (transits),
    transits[(timed_shipments * 50 + 99) // 100]::INT AS median_transit_days,
    transits[(timed_shipments * 90 + 99) // 100]::INT AS p90_transit_days
FROM offers
