"""Parquet sinks that never expose partial output or write duplicates after an interruption."""
