"""Sales reports by order, status, month, region and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.cleaning.order_totals import (
    monthly_weights,
    revenue_aggregates,
    weight_aggregates,
)
from tillroll.functions.dates import month_label, month_start
from tillroll.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE, flag, ratio, total
from tillroll.functions.text import fold
from tillroll.operators.rows import sum_by_label
from tillroll.sources.shop import Shop

ORDER_SUMMARY_COLUMNS = ("order_id", "customer_id", "order_date", "order_total_gbp")


def sort_by_total_desc(orders: DataFrame) -> DataFrame:
    """Sort orders by descending total. The ID breaks ties and lets equal totals span partitions."""
    return orders.orderBy(F.desc("order_total_gbp"), "order_id")


def order_figures(shop: Shop) -> DataFrame:
    """Return additive order measures for aggregation by status, region or month.

    A row may represent multiple orders. ``priced`` counts the orders with a non-null total, and
    ``value`` holds that total.
    """
    return shop.orders.select(
        "order_status",
        "ship_region",
        month_start("order_date").alias("order_month"),
        F.lit(1).alias("orders"),
        flag(F.isnotnull("order_total_gbp")).alias("priced"),
        F.col("order_total_gbp").alias("value"),
    )


def top_orders(shop: Shop, n: int = 15) -> DataFrame:
    """Return the ``n`` orders with the highest totals."""
    return sort_by_total_desc(shop.orders.select(*ORDER_SUMMARY_COLUMNS)).limit(n)


def orders_by_status(shop: Shop) -> DataFrame:
    """Count orders by status, most frequent first."""
    counts = sum_by_label(
        shop.derived(order_figures), "order_status", orders=F.sum("orders")
    )
    return counts.orderBy(F.desc("orders"), "order_status")


def revenue_by_month(shop: Shop) -> DataFrame:
    """Compute the order count and gross revenue per month across all order statuses."""
    return (
        shop.derived(order_figures)
        .groupBy("order_month")
        .agg(F.sum("orders").alias("orders"), total("value").alias("gross_revenue_gbp"))
        .withColumn("order_month", month_label("order_month"))
        .orderBy("order_month")
    )


def aov_by_region(shop: Shop) -> DataFrame:
    """Compute the average order value per shipping region, highest first.

    Region names are not trimmed, so whitespace-padded names form separate groups.
    """
    totals = sum_by_label(
        shop.derived(order_figures),
        "ship_region",
        value=F.sum("value"),
        priced=F.sum("priced"),
    )
    averages = totals.select(
        "ship_region",
        ratio("value", "priced", AMOUNT_TYPE).alias("avg_order_value_gbp"),
    )
    return averages.orderBy(F.desc("avg_order_value_gbp"), "ship_region")


def above_average_orders(shop: Shop) -> DataFrame:
    """Return orders whose total exceeds the exact mean, highest total first.

    Totals are whole pence, so exceeding the mean is the same as exceeding it rounded down to a
    penny. That threshold has the same type as the column, allowing predicate pushdown.
    """
    total_pence = F.sum("value") * 100
    priced_count = F.sum("priced")
    floored_mean_pence = F.try_divide(
        total_pence - F.pmod(total_pence, F.greatest(priced_count, F.lit(1))),
        priced_count,
    )
    threshold = (
        shop.derived(order_figures)
        .agg((floored_mean_pence / 100).cast(AMOUNT_TYPE))
        .scalar()
    )
    above_average = shop.orders.filter(F.col("order_total_gbp") > threshold)
    return sort_by_total_desc(
        above_average.select("order_id", "customer_id", "order_total_gbp")
    )


def mom_growth(shop: Shop) -> DataFrame:
    """Compute monthly net revenue and its growth relative to the previous month with orders."""
    monthly_revenue = (
        shop.derived(monthly_weights)
        .groupBy(F.col("order_month").alias("month"))
        .agg(total("net_revenue_gbp").alias("net_revenue_gbp"))
        .withColumn("previous", F.lag("net_revenue_gbp").over(Window.orderBy("month")))
    )
    change = F.col("net_revenue_gbp") - F.col("previous")
    return monthly_revenue.orderBy("month").select(
        month_label("month").alias("order_month"),
        "net_revenue_gbp",
        ratio(change * 100, "previous", TOTAL_TYPE).alias("mom_growth_pct"),
    )


def channel_efficiency(shop: Shop) -> DataFrame:
    """Aggregate orders, customers, revenue and order value by channel name.

    Results are sorted by descending net revenue, and orders without a matching channel are
    excluded. Revenue is pre-aggregated by channel; only the distinct customer count needs a
    shuffle by customer, and that shuffle includes no amount columns.
    """
    channels = shop.channels.select(
        "channel_id", "channel_name", fold("channel_name").alias("name_key")
    )
    revenue = (
        shop.derived(monthly_weights)
        .groupBy("channel_id")
        .agg(*weight_aggregates())
        .join(channels, "channel_id")
    )
    customer_counts = (
        shop.orders.join(channels, "channel_id")
        .groupBy("name_key")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    return (
        revenue.unionByName(customer_counts, allowMissingColumns=True)
        .groupBy("name_key")
        .agg(
            F.min("channel_name").alias("channel_name"),
            F.sum("orders").alias("orders"),
            F.sum("customers").alias("customers"),
            *revenue_aggregates(),
        )
        .drop("name_key")
        .orderBy(F.desc("net_revenue_gbp"), "channel_name")
    )
