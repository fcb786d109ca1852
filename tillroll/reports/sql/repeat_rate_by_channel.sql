-- The share of surviving accounts with several orders, per acquisition channel.
SELECT min(channel_name) AS channel_name, count(*) AS customers,
    round(count(repeater) * 100000 // count(*) * 0.00001, 4) AS repeat_purchase_rate
FROM ${customers_dedup}
LEFT JOIN marketing_channels ON channel_id = acquisition_channel_id
LEFT JOIN (
    SELECT customer_id AS repeater FROM shop_orders GROUP BY customer_id HAVING count(*) > 1
) ON repeater = customer_id
GROUP BY strip_accents(lower(channel_name))
