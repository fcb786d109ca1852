-- Reviews with the first test that they fail.
WITH tested AS (
    SELECT review.*, CASE
        WHEN purchase.order_id IS NULL THEN 'no_order'
        WHEN review.customer_id != purchase.customer_id THEN 'other_customer'
        WHEN NOT EXISTS (
            FROM order_items AS line
            WHERE line.order_id = review.order_id AND line.product_id = review.product_id
        ) THEN 'product_not_in_order'
        WHEN review_date < order_date THEN 'before_order'
    END AS fault
    FROM reviews AS review
    LEFT JOIN shop_orders AS purchase ON review.order_id = purchase.order_id
)
SELECT review_id, order_id, product_id, customer_id, coalesce(fault, 'posted_twice') AS reason
FROM tested
QUALIFY fault IS NOT NULL
    OR review_id > min(review_id) OVER (PARTITION BY order_id, product_id, fault)
