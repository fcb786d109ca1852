-- Each data line's outcome. A key is loaded if one of its lines has only loaded parents, and the
-- longest chain of parents has five tables, so five steps settle every key.
WITH RECURSIVE fields AS MATERIALIZED (SELECT * FROM ${csv_fields}),
parent_of (column_name, parent) AS (
    VALUES
        ('acquisition_channel_id', 'marketing_channels'), ('channel_id', 'marketing_channels'),
        ('category_id', 'categories'), ('customer_id', 'customers'), ('product_id', 'products'),
        ('order_id', 'shop_orders'), ('order_item_id', 'order_items')
),
lines AS MATERIALIZED (
    SELECT line_id, target_table,
        CASE
            WHEN count(place) = 0 THEN 'malformed'
            WHEN NOT bool_and(is_valid) THEN 'bad_value'
            WHEN count(field) FILTER (place = 1) = 0 THEN 'null_key'
        END AS defect,
        if(defect IS NULL, max(try_cast(field AS BIGINT)) FILTER (place = 1), NULL) AS key_value
    FROM csv_lines
    LEFT JOIN fields USING (line_id, target_table)
    WHERE line_no > 1 AND target_table IN (SELECT target_table FROM ${csv_columns})
    GROUP BY line_id, target_table
),
links AS MATERIALIZED (
    SELECT line_id, parent, try_cast(field AS BIGINT) AS parent_key
    FROM fields
    JOIN parent_of USING (column_name)
    WHERE place > 1 AND field IS NOT NULL
),
supported AS (
    SELECT 1 AS step, line_id, target_table, key_value FROM lines WHERE defect IS NULL
    UNION ALL
    SELECT step + 1, line_id, target_table, key_value
    FROM supported
    WHERE step < 5 AND line_id NOT IN (
        SELECT links.line_id
        FROM links
        ANTI JOIN supported AS candidate
            ON candidate.target_table = parent AND candidate.key_value = parent_key
    )
)
SELECT line_id, target_table, key_value,
    coalesce(defect, verdict, 'missing_parent') AS outcome
FROM lines
LEFT JOIN (
    SELECT line_id, if(
        line_id = min(line_id) OVER (PARTITION BY target_table, key_value),
        'loaded', 'duplicate_key'
    ) AS verdict
    FROM supported
    WHERE step = 5
) USING (line_id)
