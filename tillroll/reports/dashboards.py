"""Pre-aggregated sales tables for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.numbers import AMOUNT_TYPE, coalesce_zero, ratio, total
from tillroll.functions.text import fold
from tillroll.operators.rows import spread
from tillroll.operators.series import fill_calendar
from tillroll.sources.shop import Shop

# The bit set in `total_level` for each dimension that is rolled up.
_GROUPING_ID_BITS = {"month": 4, "channel_id": 2, "region_key": 1}

ACTIVE_DAYS = 28
DAYS_TO_SAME_WEEKDAY_LAST_YEAR = 364


def revenue_cube(shop: Shop) -> DataFrame:
    """Build a cube of orders, exact distinct customers and revenue by month, channel and region.

    ``total_level`` is a bitmask of the rolled-up dimensions: month (4), channel (2) and region (1).

    Sums are rolled up from the finest grain. Distinct counts are not additive, so orders are
    deduplicated to one row per customer and cell, which also limits skew from resellers. Rows are
    then partitioned by customer, so the eight grouping sets are expanded and deduplicated within
    each task without shuffling eight times the rows.
    """
    orders = shop.orders.withColumns(
        {"month": month_start("order_date"), "ship_region": F.trim("ship_region")}
    )
    additive_metrics = (
        orders.groupBy("month", "channel_id", "ship_region")
        .agg(
            F.count("*").alias("orders"),
            F.count("order_total_gbp").alias("priced"),
            F.sum("order_total_gbp").alias("gross"),
        )
        .withColumn("region_key", fold("ship_region"))
        .withColumn(
            "ship_region", F.min("ship_region").over(Window.partitionBy("region_key"))
        )
        .transform(_expand_grouping_sets)
    )
    customer_counts = (
        orders.select(
            "customer_id",
            "month",
            "channel_id",
            fold("ship_region").alias("region_key"),
        )
        .filter(F.isnotnull("customer_id"))
        .distinct()
        .transform(spread, "customer_id")
        .transform(_expand_grouping_sets)
        .distinct()
        .groupBy("total_level", *_GROUPING_ID_BITS)
        .agg(F.count("*").alias("customers"))
    )
    return (
        additive_metrics.unionByName(customer_counts, allowMissingColumns=True)
        .groupBy(
            "total_level",
            month_label("month").alias("order_month"),
            "channel_id",
            "region_key",
        )
        .agg(
            F.when(F.isnotnull("region_key"), F.min("ship_region")).alias(
                "ship_region"
            ),
            F.sum("orders").alias("orders"),
            coalesce_zero(F.sum("customers")).alias("customers"),
            total("gross").alias("gross_revenue_gbp"),
            ratio(F.sum("gross"), F.sum("priced"), AMOUNT_TYPE).alias(
                "avg_order_value_gbp"
            ),
        )
        .drop("region_key")
    )


def _expand_grouping_sets(cells: DataFrame) -> DataFrame:
    """Expand each row into the eight grouping sets, setting rolled-up dimensions to null."""
    grouping_id = F.col("total_level")
    return cells.withColumn(
        "total_level", F.explode(F.lit(list(range(8))))
    ).withColumns(
        {
            name: F.when(grouping_id.bitwiseAND(bit) == 0, F.col(name))
            for name, bit in _GROUPING_ID_BITS.items()
        }
    )


def daily_sales_trend(shop: Shop) -> DataFrame:
    """Compute daily sales with rolling 7-day revenue, active customers and prior-year revenue.

    Each order date starts an activity interval that ends after 28 days or on the customer's next
    order date, whichever is first. A customer's intervals never overlap, so a running sum of start
    and end deltas gives the exact distinct count without exploding each interval into 28 rows.
    """
    order_date = F.col("order_date")
    has_customer = F.isnotnull("customer_id").cast("int")
    next_order_date = F.lead(order_date).over(
        Window.partitionBy("customer_id").orderBy(order_date)
    )
    customer_days = (
        shop.orders.filter(order_date.isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("orders"), F.sum("order_total_gbp").alias("gross"))
        .withColumn("span_end", F.least(next_order_date, order_date + ACTIVE_DAYS))
    )
    is_start = F.col("edge") == 0
    daily_metrics = (
        customer_days.select(
            "*",
            F.posexplode(F.array(order_date, "span_end")).alias(
                "edge", "calendar_date"
            ),
        )
        .groupBy("calendar_date")
        .agg(
            F.sum(F.when(is_start, F.col("orders"))).alias("orders"),
            total(F.when(is_start, F.col("gross"))).alias("gross_revenue_gbp"),
            F.sum(F.when(is_start, has_customer).otherwise(-has_customer)).alias(
                "active_change"
            ),
        )
    )

    date_window = Window.orderBy("calendar_date")
    prior_year_revenue = F.lag("gross_revenue_gbp", DAYS_TO_SAME_WEEKDAY_LAST_YEAR)
    return (
        fill_calendar(daily_metrics, "calendar_date", until_last="orders")
        .select(
            "calendar_date",
            "orders",
            "gross_revenue_gbp",
            F.sum("gross_revenue_gbp")
            .over(date_window.rowsBetween(-6, 0))
            .alias("gross_7d_gbp"),
            F.sum("active_change").over(date_window).alias("active_customers_28d"),
            prior_year_revenue.over(date_window).alias("gross_last_year_gbp"),
        )
        .orderBy("calendar_date")
    )
