"""Column expressions shared by all jobs, composed from Spark's built-in functions."""
