-- The quality-flag rows with at least one flag set.
SELECT * FROM ${order_quality_flags} WHERE greatest(*COLUMNS('_flag$')) = 1
