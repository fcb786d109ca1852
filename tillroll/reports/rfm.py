"""Customer segmentation by recency, frequency and monetary value (RFM) quartiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.order_totals import (
    get_orders_with_net_revenue,
    weight_aggregates,
    weighted_orders,
)
from tillroll.functions.numbers import TOTAL_TYPE, mean, coalesce_zero, total
from tillroll.operators.ordering import with_ntiles
from tillroll.session import checkpoint
from tillroll.sources.shop import Shop

AS_OF = date(2025, 12, 31)

# Minimum RFM score for each segment. Scores range from 3 to 12.
SEGMENTS = {"Champions": 10, "Loyal": 8, "Promising": 6, "At-Risk": 3}


def aggregate_customer_activity(
    orders: DataFrame, amount_col: str, as_of: date, *extra_aggregates: Column
) -> DataFrame:
    """Compute recency, order count, ``amount_col`` total and ``extra_aggregates`` per customer."""
    return orders.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count("*").alias("frequency"),
        total(amount_col).alias("monetary_gbp"),
        *extra_aggregates,
    )


def customer_totals(shop: Shop, as_of: date = AS_OF) -> DataFrame:
    """Aggregate activity and weights per customer. Spark prunes columns a report does not use."""
    orders = shop.derived(weighted_orders)
    return aggregate_customer_activity(
        orders, "net_revenue_gbp", as_of, *weight_aggregates()
    )


def _with_rfm_scores(activity: DataFrame, reward_recent: bool) -> DataFrame:
    """Add the RFM quartiles, score and segment, breaking ties by customer ID."""
    nulls_last_sentinel = F.lit(2**31)
    quartiles = with_ntiles(
        checkpoint(activity),
        tiles=4,
        unique="customer_id",
        recency_quartile=F.coalesce(-F.col("recency_days"), nulls_last_sentinel),
        frequency_quartile=F.col("frequency"),
        monetary_quartile=F.col("monetary_gbp"),
    )
    recency_score = (
        F.col("recency_quartile") if reward_recent else 5 - F.col("recency_quartile")
    )
    score = recency_score + F.col("frequency_quartile") + F.col("monetary_quartile")
    segment = F.coalesce(
        *(
            F.when(F.col("rfm_score") >= min_score, name)
            for name, min_score in SEGMENTS.items()
        )
    )
    return quartiles.withColumn("rfm_score", score).withColumn(
        "customer_segment", segment
    )


def rfm_segments(
    shop: Shop, as_of: date = AS_OF, reward_recent: bool = False
) -> DataFrame:
    """Compute each segment's size and net value from the cleaned orders, highest value first.

    By default, the least recent customers get the highest recency score, matching the existing
    report. Set ``reward_recent`` to score the most recent customers highest instead.
    """
    totals = (
        shop.derived(customer_totals)
        if as_of == AS_OF
        else customer_totals(shop, as_of)
    )
    activity = totals.select("customer_id", "recency_days", "frequency", "monetary_gbp")
    return (
        _with_rfm_scores(activity, reward_recent)
        .groupBy("customer_segment")
        .agg(
            F.count("*").alias("customers"),
            mean("monetary_gbp", TOTAL_TYPE).alias("avg_customer_value_gbp"),
            total("monetary_gbp").alias("total_value_gbp"),
        )
        .orderBy(F.desc("total_value_gbp"), "customer_segment")
    )


def rfm_customer_scores(shop: Shop, as_of: date = AS_OF) -> DataFrame:
    """Compute each customer's RFM quartiles and segment for campaign lists.

    Orders with a null customer ID or date are excluded. Each remaining order counts once, and
    recent buyers score higher.
    """
    orders = get_orders_with_net_revenue(shop).dropna(
        subset=["customer_id", "order_date"]
    )
    activity = aggregate_customer_activity(orders, "net_revenue_gbp", as_of)
    return _with_rfm_scores(
        activity.withColumn("monetary_gbp", coalesce_zero("monetary_gbp")),
        reward_recent=True,
    )
