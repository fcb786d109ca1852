"""Entry points that run each model on the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    delivery,
    demand,
    fraud,
    rating_delay,
    recommendations,
    repeat_purchase,
    return_risk,
    review_ratings,
    value_clusters,
)
from tillroll.sources.shop import Shop


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again in the next quarter."""
    return repeat_purchase.repeat_purchase_model(Shop.from_parquet(spark, data_dir))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each recent order line."""
    return return_risk.return_risk_model(Shop.from_parquet(spark, data_dir))


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and spend."""
    return value_clusters.customer_value_clusters(Shop.from_parquet(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products for each customer."""
    return recommendations.product_recommendations(Shop.from_parquet(spark, data_dir))


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days from order to delivery for each recent shipment."""
    return delivery.delivery_time_model(Shop.from_parquet(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecast and actual units per category over a four-week horizon."""
    return demand.category_demand_forecast(Shop.from_parquet(spark, data_dir))


def rating_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in rating per day of dispatch lag and per day in transit."""
    return rating_delay.rating_delay_regression(Shop.from_parquet(spark, data_dir))


def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from review text."""
    return review_ratings.review_rating_model(Shop.from_parquet(spark, data_dir))


def order_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by a fraud score based on value, discounts, payments and returns."""
    return fraud.order_fraud_scores(Shop.from_parquet(spark, data_dir))
