-- Categories whose two names differ in more than outer spaces, case and accents.
SELECT * EXCLUDE (category_code)
FROM categories
WHERE strip_accents(lower(trim(category_name))) != strip_accents(lower(trim(category_name_raw)))
