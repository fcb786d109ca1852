-- The size of each group of likely duplicates.
SELECT * EXCLUDE (first_order_id, last_order_id) FROM ${duplicate_order_groups}
