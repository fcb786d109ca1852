-- The place, name and declared type of every CSV column. A length of 0 means any length.
WITH layouts (target_table, layout) AS (
    VALUES
        ('categories', 'category_id:id category_code:text:10 category_name:text:100
            category_name_raw:text:100'),
        ('marketing_channels', 'channel_id:id channel_name:text:100 channel_group:text:50'),
        ('customers', 'customer_id:id first_name:text:100 last_name:text:100 email:text:255
            signup_date:date city:text:100 region:text:100 country:text:50
            acquisition_channel_id:id customer_type:text:50 is_duplicate_seed:byte'),
        ('products', 'product_id:id sku:text:50 product_name:text:255 brand:text:100
            category_id:id cost_gbp:decimal:10:2 list_price_gbp:decimal:10:2 is_active:byte
            avg_rating_seed:decimal:3:1 weight_kg:decimal:8:2 launch_date:date'),
        ('shop_orders', 'order_id:id customer_id:id order_date:date order_status:text:50
            channel_id:id ship_city:text:100 ship_region:text:100 total_units:int
            subtotal_gbp:decimal:12:2 discount_gbp:decimal:12:2 shipping_fee_gbp:decimal:10:2
            order_total_gbp:decimal:12:2'),
        ('order_items', 'order_item_id:id order_id:id product_id:id quantity:int
            unit_price_gbp:decimal:10:2 discount_gbp:decimal:10:2 line_total_gbp:decimal:12:2'),
        ('payments', 'payment_id:id order_id:id payment_date:timestamp payment_method:text:50
            payment_status:text:50 amount_paid_gbp:decimal:12:2 refund_amount_gbp:decimal:12:2'),
        ('shipments', 'shipment_id:id order_id:id carrier:text:50 shipped_date:date
            delivered_date:date delivery_service:text:50 shipment_status:text:50'),
        ('order_returns', 'return_id:id order_id:id order_item_id:id return_date:date
            return_reason:text:100 refund_gbp:decimal:12:2 return_status:text:50'),
        ('reviews', 'review_id:id order_id:id product_id:id customer_id:id rating:int
            review_title:text:255 review_text:text:0 review_date:date')
),
entries AS (
    SELECT target_table, generate_subscripts(words, 1) AS place, split(unnest(words), ':') AS parts
    FROM (SELECT target_table, regexp_split_to_array(layout, '\s+') AS words FROM layouts)
)
SELECT target_table, place, parts[1] AS column_name, parts[2] AS kind,
    parts[3]::INT AS width, parts[4]::INT AS places,
    count(*) OVER (PARTITION BY target_table) AS field_count
FROM entries
