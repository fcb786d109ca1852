"""Daily demand forecasts per category over a multi-week horizon."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import coalesce_zero
from tillroll.session import checkpoint
from tillroll.sources.shop import Shop

LEVEL_WEEKS = 8
WEEKS_PER_YEAR = 52
# Additive smoothing, in daily units, which shrinks ratios towards 1 when volume is low.
PRIOR_UNITS = 7


def category_demand_forecast(
    shop: Shop, cutoff: date = date(2025, 10, 1), days: int = 28
) -> DataFrame:
    """Return daily forecast and actual units per category for ``days`` days from the cutoff.

    The forecast is the product of the category's recent daily level, a shop-wide weekday factor
    and the category's seasonal change over the same weeks in prior years. All three are estimated
    from all units ordered before the cutoff. They use medians, so a one-off wholesale order has
    little effect, while one that recurs weekly is fully reflected.
    """
    orders = shop.orders.filter(F.col("order_date") < cutoff + timedelta(days))
    daily_sales = checkpoint(
        shop.items.filter(F.col("quantity") > 0)
        .join(orders, "order_id")
        .join(shop.products, "product_id")
        .groupBy("category_id", F.datediff("order_date", F.lit(cutoff)).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    history = _fill_missing_days(daily_sales.filter(F.col("day") < 0))
    forecast = (
        coalesce_zero("level")
        * F.nvl("season", F.lit(1))
        * F.nvl("weekday_factor", F.lit(1))
    )
    return (
        shop.categories.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .withColumn("weekday", F.pmod("day", 7))
        .join(daily_sales, ["category_id", "day"], "left")
        .join(
            _estimate_level_and_seasonality(history, math.ceil(days / 7)),
            "category_id",
            "left",
        )
        .join(_estimate_weekday_factors(history), "weekday", "left")
        .select(
            "category_id",
            F.date_add(F.lit(cutoff), "day").alias("forecast_date"),
            coalesce_zero("units").alias("actual_units"),
            forecast.alias("forecast_units"),
        )
    )


def _fill_missing_days(sales: DataFrame) -> DataFrame:
    """Zero-fill missing days between each category's first sale and the cutoff."""
    next_sale = F.lead("day", default=0).over(
        Window.partitionBy("category_id").orderBy("day")
    )
    exploded_days = F.posexplode(F.sequence("day", F.col("next_sale") - 1)).alias(
        "days_later", "day"
    )
    return (
        sales.withColumn("next_sale", next_sale)
        .select("category_id", "units", exploded_days)
        .withColumn(
            "units", F.when(F.col("days_later") == 0, F.col("units")).otherwise(0)
        )
    )


def _estimate_level_and_seasonality(
    history: DataFrame, horizon_weeks: int
) -> DataFrame:
    """Estimate each category's daily ``level`` in its median recent week and its ``season`` factor.

    The factor is the geometric mean change across the cutoff date in prior years. Each year
    confounds seasonality with growth and noise, so an extra year of no change is added as a prior.
    """
    week = F.col("week")
    years_back = F.col("years_back")
    week_offset = week + years_back * WEEKS_PER_YEAR
    yearly_medians = (
        history.groupBy("category_id", F.floor(F.col("day") / 7).alias("week"))
        .agg(F.avg("units").alias("units"))
        .withColumn("years_back", -F.floor((week + LEVEL_WEEKS) / WEEKS_PER_YEAR))
        .filter(week_offset < horizon_weeks)
        .groupBy("category_id", "years_back")
        .agg(
            F.median(F.when(week_offset < 0, F.col("units"))).alias("before"),
            F.median(F.when(week_offset >= 0, F.col("units"))).alias("after"),
        )
    )
    log_ratio = F.log((F.col("after") + PRIOR_UNITS) / (F.col("before") + PRIOR_UNITS))
    return yearly_medians.groupBy("category_id").agg(
        F.max(F.when(years_back == 0, F.col("before"))).alias("level"),
        F.exp(F.sum(log_ratio) / (F.count(log_ratio) + 1)).alias("season"),
    )


def _estimate_weekday_factors(history: DataFrame) -> DataFrame:
    """Return each weekday's smoothed median shop-wide sales relative to the mean over weekdays."""
    smoothed_median = F.median("units") + PRIOR_UNITS
    return (
        history.groupBy("day")
        .agg(F.sum("units").alias("units"))
        .groupBy(F.pmod("day", 7).alias("weekday"))
        .agg(
            (smoothed_median / F.avg(smoothed_median).over(Window.partitionBy())).alias(
                "weekday_factor"
            )
        )
    )
