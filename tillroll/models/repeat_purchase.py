"""Repeat purchase prediction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.fitting import fit_logistic_regression
from tillroll.sources.shop import Shop

LOOKBACK_DAYS = (30, 90, 180, 365)
_YEAR = timedelta(days=365)


def repeat_purchase_model(
    shop: Shop, cutoff: date = date(2025, 10, 1), horizon_days: int = 92
) -> DataFrame:
    """Predict each existing customer's probability of ordering within ``horizon_days`` of cutoff.

    The model is trained on earlier snapshots whose labels were known by the cutoff. One snapshot
    is taken a year earlier to capture seasonality.
    """
    orders = shop.orders.select("customer_id", "order_date").dropna()
    horizon = timedelta(days=horizon_days)
    training_dates = {
        cutoff - horizon,
        cutoff - 2 * horizon,
        cutoff - max(_YEAR, horizon),
    }
    features = _build_features(same_season=F.col("as_of").isin(cutoff, cutoff - _YEAR))

    training = _build_customer_snapshots(
        orders.filter(F.col("order_date") < cutoff),
        sorted(training_dates),
        horizon_days,
    )
    label = {"label": F.col("ordered_again").cast("double"), "weight": F.lit(1.0)}
    predict = fit_logistic_regression(
        training.withColumns(features | label), list(features), default=0.5
    )
    return predict(
        _build_customer_snapshots(orders, [cutoff], horizon_days).withColumns(features)
    ).select(
        "customer_id",
        "prior_orders",
        "ordered_again",
        F.col("prediction").alias("probability"),
    )


def _build_customer_snapshots(
    orders: DataFrame, as_of_dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Aggregate each customer's order history as of each date, with a repeat purchase label."""
    age = F.datediff("as_of", "order_date")
    return (
        orders.withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
        .filter(age > -horizon_days)
        .groupBy("customer_id", "as_of")
        .agg(
            F.count_if(age > 0).alias("prior_orders"),
            F.bool_or(age <= 0).alias("ordered_again"),
            F.min(F.when(age > 0, age)).alias("days_silent"),
            F.max(age).alias("days_known"),
            *(
                F.count_if(age.between(1, days)).alias(f"orders_{days}d")
                for days in LOOKBACK_DAYS
            ),
        )
        .filter(F.col("prior_orders") > 0)
    )


def _build_features(same_season: Column) -> dict[str, Column]:
    order_count = F.col("prior_orders")
    recency = F.col("days_silent")
    tenure = F.col("days_known")
    return {
        "log_orders": F.log(order_count),
        "one_time_buyer": (order_count == 1).cast("double"),
        "log_days_silent": F.log(recency + 30),
        "years_silent": recency / 365,
        "log_days_known": F.log(tenure + 30),
        "orders_missed": F.log1p(recency * (order_count - 1) / (tenure - recency + 30)),
        "same_season": same_season.cast("double"),
        **{f"log_orders_{days}d": F.log1p(f"orders_{days}d") for days in LOOKBACK_DAYS},
    }
