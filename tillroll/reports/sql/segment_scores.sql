-- The segment for each score.
SELECT customer_segment, unnest(generate_series(lowest, highest)) AS rfm_score
FROM (
    VALUES ('Champions', 10, 12), ('Loyal', 8, 9), ('Promising', 6, 7), ('At-Risk', 3, 5)
) AS bands (customer_segment, lowest, highest)
