-- The groups of likely duplicates once every order has arrived.
SELECT * FROM ${duplicate_order_groups}
