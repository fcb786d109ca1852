"""Data quality checks for key violations, missing values and inconsistencies in the raw data."""
