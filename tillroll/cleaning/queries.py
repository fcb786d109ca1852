"""Entry points for the cleaned views over the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.cleaning import catalogue, customers, orders
from tillroll.sources.shop import Shop


def categories_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all categories with standardised names."""
    return catalogue.categories_clean(Shop.from_parquet(spark, data_dir))


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with product, category and estimated gross profit."""
    return catalogue.order_items_enriched(Shop.from_parquet(spark, data_dir))


def customers_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customer accounts by email."""
    return customers.customers_dedup(Shop.from_parquet(spark, data_dir))


def order_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to payments and shipments and add four data quality flags."""
    return orders.order_quality_flags(Shop.from_parquet(spark, data_dir))


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order locations, fill missing payment fields, and add net revenue and a review flag."""
    return orders.orders_clean(Shop.from_parquet(spark, data_dir))


def order_customer_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's cleaned order rows chronologically."""
    return orders.order_customer_sequence(Shop.from_parquet(spark, data_dir))
