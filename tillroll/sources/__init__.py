"""Parquet and CSV readers that load the shop's tables with their declared schemas."""
