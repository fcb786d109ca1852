"""Monthly cohort analysis based on each customer's first order.

Orders are pre-aggregated to one row per customer and month, so each customer's window partition
is bounded by the number of calendar months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start, months_apart
from tillroll.functions.numbers import (
    RATE_TYPE,
    TOTAL_TYPE,
    coalesce_zero,
    ratio,
    total,
)
from tillroll.operators.series import fill_calendar
from tillroll.sources.shop import Shop

_COHORT_AGE_COLUMN = "months_since_first_purchase"


def _aggregate_by_customer_month(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("order_total_gbp").alias("gross"))
    )


def _aggregate_by_cohort_age(orders: DataFrame) -> DataFrame:
    """Aggregate active customers and revenue for each observed cohort and age in months."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        _aggregate_by_customer_month(orders)
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            months_apart("month", "cohort_month").alias(_COHORT_AGE_COLUMN),
        )
        .agg(
            F.count("*").alias("active_customers"),
            total("gross").alias("gross_revenue_gbp"),
        )
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Count active customers by cohort month and months since their first order."""
    return (
        _aggregate_by_cohort_age(shop.orders)
        .select(
            F.col("cohort_month").cast("string"), _COHORT_AGE_COLUMN, "active_customers"
        )
        .orderBy("cohort_month", _COHORT_AGE_COLUMN)
    )


def cohort_value_matrix(shop: Shop) -> DataFrame:
    """Build a dense cohort matrix with retention and cumulative revenue per acquired customer."""
    cohort_window = Window.partitionBy("cohort_month").orderBy(_COHORT_AGE_COLUMN)
    latest_month = F.max(F.add_months("cohort_month", F.col(_COHORT_AGE_COLUMN))).over(
        Window.partitionBy()
    )
    fill_end_age = F.coalesce(
        F.lead(_COHORT_AGE_COLUMN).over(cohort_window) - 1,
        months_apart("latest_month", "cohort_month"),
    )
    is_observed = F.col("age") == F.col(_COHORT_AGE_COLUMN)
    matrix = (
        _aggregate_by_cohort_age(shop.orders.filter(F.isnotnull("order_date")))
        .withColumn("latest_month", latest_month)
        .withColumn("last_empty_age", fill_end_age)
        .withColumn("age", F.explode(F.sequence(_COHORT_AGE_COLUMN, "last_empty_age")))
        .select(
            "cohort_month",
            F.col("age").alias(_COHORT_AGE_COLUMN),
            coalesce_zero(F.when(is_observed, F.col("active_customers"))).alias(
                "active_customers"
            ),
            coalesce_zero(F.when(is_observed, F.col("gross_revenue_gbp"))).alias(
                "gross_revenue_gbp"
            ),
        )
    )
    return (
        matrix.withColumn(
            "cohort_size", F.first("active_customers").over(cohort_window)
        )
        .withColumn("gross_so_far", F.sum("gross_revenue_gbp").over(cohort_window))
        .select(
            "cohort_month",
            _COHORT_AGE_COLUMN,
            "cohort_size",
            "active_customers",
            ratio("active_customers", "cohort_size", RATE_TYPE).alias("retention_rate"),
            "gross_revenue_gbp",
            ratio("gross_so_far", "cohort_size", TOTAL_TYPE).alias(
                "cumulative_value_gbp"
            ),
        )
        .orderBy("cohort_month", _COHORT_AGE_COLUMN)
    )


def customer_growth_accounting(shop: Shop) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed customers per month."""
    previous_active_month = F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    gap_months = months_apart("month", "last_active")
    monthly_counts = (
        _aggregate_by_customer_month(shop.orders.filter(F.isnotnull("order_date")))
        .withColumn("last_active", previous_active_month)
        .groupBy("month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(gap_months.isNull()).alias("new_customers"),
            F.count_if(gap_months == 1).alias("retained_customers"),
            F.count_if(gap_months > 1).alias("reactivated_customers"),
        )
    )
    previous_active_count = F.lag("active_customers", default=0).over(
        Window.orderBy("month")
    )
    return (
        fill_calendar(
            monthly_counts, "month", until_last="active_customers", unit="month"
        )
        .withColumn(
            "lapsed_customers", previous_active_count - F.col("retained_customers")
        )
        .orderBy("month")
        .withColumn("month", month_label("month"))
        .withColumnRenamed("month", "order_month")
    )
