-- Each category under the standard name for its typed name, or else under its own.
SELECT category_id, category_code, coalesce(standard, trim(category_name)) AS category_name_clean
FROM categories
LEFT JOIN (
    VALUES
        ('home and kitchen', 'Home & Kitchen'),
        ('fashion', 'Fashion'),
        ('beauty', 'Beauty'),
        ('books and stationery', 'Books & Stationery')
) AS aliases (typed, standard) ON strip_accents(lower(trim(category_name_raw))) = typed
