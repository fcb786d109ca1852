-- Table sizes, missing values and the number of findings of each exception check.
SELECT 'rows_' || table_name AS check_name, row_count FROM ${row_counts}
UNION ALL SELECT 'customers_missing_city', customers_missing_city FROM ${missing_customer_fields}
UNION ALL SELECT 'customers_missing_email', customers_missing_email FROM ${missing_customer_fields}
UNION ALL SELECT 'payments_missing_method', payments_missing_method FROM ${missing_payment_method}
UNION ALL SELECT 'reviews_missing_text', reviews_missing_text FROM ${missing_review_text}
UNION ALL SELECT 'duplicate_emails', count(*) FROM ${duplicate_emails}
UNION ALL SELECT 'category_name_mismatches', count(*) FROM ${category_name_mismatches}
UNION ALL SELECT 'payment_exceptions', count(*) FROM ${payment_exceptions}
UNION ALL SELECT 'shipping_sequence_exceptions', count(*) FROM ${shipping_sequence_exceptions}
UNION ALL SELECT 'discount_exceptions', count(*) FROM ${discount_exceptions}
