"""Business-wide KPI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.cleaning.order_totals import (
    monthly_weights,
    get_orders_with_net_revenue,
    revenue_aggregates,
    weight_aggregates,
)
from tillroll.functions.dates import month_label, month_start
from tillroll.functions.numbers import (
    AMOUNT_TYPE,
    RATE_TYPE,
    coalesce_zero,
    ratio,
    total,
)
from tillroll.reports.rfm import customer_totals
from tillroll.sources.shop import Shop


def monthly_kpis(shop: Shop) -> DataFrame:
    """Compute monthly order count, active customers, revenue and order value from cleaned orders.

    Revenue is aggregated directly by month, so its join needs no customer IDs. Customers are
    counted separately from the orders table, so that shuffle needs no amount columns.
    """
    month = month_start("order_date").alias("order_month")
    revenue = (
        shop.derived(monthly_weights).groupBy("order_month").agg(*weight_aggregates())
    )
    customer_counts = shop.orders.groupBy(month).agg(
        F.count_distinct("customer_id").alias("customers")
    )
    return (
        revenue.unionByName(customer_counts, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            F.sum("orders").alias("orders"),
            coalesce_zero(F.sum("customers")).alias("active_customers"),
            *revenue_aggregates(),
        )
        .withColumn("order_month", month_label("order_month"))
        .orderBy("order_month")
    )


def executive_kpis(shop: Shop) -> DataFrame:
    """Return one row of totals over the cleaned orders, including the repeat order share.

    Each customer has exactly one first row, so repeats equal the row count minus the customer count
    and no sort is needed. For this share, orders with a null customer ID count as one customer's.
    """
    row_count = F.sum("clean_rows")
    return shop.derived(customer_totals).agg(
        coalesce_zero(F.sum("orders")).alias("total_orders"),
        F.count("customer_id").alias("active_customers"),
        *revenue_aggregates(),
        ratio(row_count - F.count("*"), row_count, RATE_TYPE).alias(
            "repeat_order_share"
        ),
    )


def headline_kpis(shop: Shop) -> DataFrame:
    """Compute six headline KPIs, counting each order once regardless of payment attempts."""
    has_customer = F.isnotnull("customer_id")
    repeat_customers = F.count_if(has_customer & (F.col("orders") > 1))
    repeat_pct = ratio(
        repeat_customers * 100, F.count_if(has_customer), DecimalType(4, 1)
    )
    return (
        get_orders_with_net_revenue(shop)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.count("order_total_gbp").alias("priced"),
            F.sum("order_total_gbp").alias("gross"),
            F.sum("net_revenue_gbp").alias("net"),
        )
        .agg(
            total("gross").alias("gross_revenue_gbp"),
            total("net").alias("net_revenue_gbp"),
            coalesce_zero(F.sum("orders")).alias("orders"),
            F.count_if(has_customer).alias("active_customers"),
            ratio(F.sum("gross"), F.sum("priced"), AMOUNT_TYPE).alias(
                "avg_order_value_gbp"
            ),
            repeat_pct.alias("repeat_customer_pct"),
        )
    )
