"""PySpark ingestion, data quality checks, cleaning and reporting for e-commerce data."""

from tillroll.session import build_session
from tillroll.sources.shop import Shop

__all__ = ["Shop", "build_session"]
