"""Cleaned views used by the reports. The raw tables are never modified."""
