-- Every subset of up to four products of every basket, counted.
WITH RECURSIVE members AS (SELECT * FROM ${basket_members}),
subsets AS (
    SELECT order_id, [product_id] AS ids FROM members
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM subsets
    JOIN members USING (order_id)
    WHERE len(ids) < 4 AND product_id > ids[-1]
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS orders,
    orders / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM subsets
WHERE len(ids) > 1
GROUP BY ids
HAVING orders >= 5 AND orders * 5000 >= (SELECT count(DISTINCT order_id) FROM members)
