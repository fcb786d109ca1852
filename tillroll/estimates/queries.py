"""Entry points for approximate queries over the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.estimates import sketches
from tillroll.sinks.runs import publish
from tillroll.sources.shop import Shop


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save customer sketches per month and channel, and estimate all subtotals from them."""
    sketches_df = sketches.customer_sketches(Shop.from_parquet(spark, data_dir))
    return sketches.active_customers(
        publish(sketches_df, output_dir, "customer_sketches")
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value, per month and overall."""
    return sketches.order_value_percentiles(Shop.from_parquet(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear on at least 0.2% of all order lines."""
    return sketches.best_sellers(Shop.from_parquet(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and approximate distinct values for every column of the ten tables."""
    return sketches.column_profile(Shop.from_parquet(spark, data_dir))
