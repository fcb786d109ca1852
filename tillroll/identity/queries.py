"""Entry points for duplicate account detection over the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.identity import clusters, typos
from tillroll.sources.shop import Shop


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by email or by name and city."""
    return clusters.customer_identity_clusters(Shop.from_parquet(spark, data_dir))


def similar_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of emails with an edit distance of 1 or 2."""
    return typos.similar_customer_emails(Shop.from_parquet(spark, data_dir))
