"""Market basket queries over the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.baskets import associations, centrality
from tillroll.sources.shop import Shop


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift, for cross-selling."""
    return associations.products_bought_together(Shop.from_parquet(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products, as candidates for bundles."""
    return associations.frequent_baskets(Shop.from_parquet(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank centrality in the co-purchase graph."""
    return centrality.product_copurchase_rank(Shop.from_parquet(spark, data_dir))
