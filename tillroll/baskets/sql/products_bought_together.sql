-- Pairs of products that share at least three baskets.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM ${basket_members}
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
        a.baskets AS orders_a, b.baskets AS orders_b
    FROM members AS a
    JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING orders_both >= 3
)
SELECT *, orders_both / orders_a AS confidence_a_to_b, orders_both / orders_b AS confidence_b_to_a,
    orders_both * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b) AS lift
FROM pairs
