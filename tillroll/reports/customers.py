"""Customer value and purchase frequency reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.cleaning.customers import survivors
from tillroll.cleaning.order_totals import get_orders_with_net_revenue, weighted_orders
from tillroll.functions.numbers import RATE_TYPE, coalesce_zero, ratio, total
from tillroll.operators.joins import find_hot_keys
from tillroll.operators.rows import explode_sequence, spread, sum_by_label
from tillroll.reports.rfm import customer_totals
from tillroll.session import checkpoint
from tillroll.sources.shop import Shop

_ORDER_DATE_COLUMNS = ("customer_id", "order_id", "order_date")


def top_customers(shop: Shop, n: int = 20) -> DataFrame:
    """Return the top ``n`` surviving accounts by net revenue from their own orders."""
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    return (
        survivors(shop.customers, "first_name", "last_name")
        .join(shop.derived(customer_totals), "customer_id")
        .select(
            "customer_id", full_name.alias("customer_name"), "orders", "net_revenue_gbp"
        )
        .orderBy(F.desc("net_revenue_gbp"), "customer_id")
        .limit(n)
    )


def repeat_rate_by_channel(shop: Shop) -> DataFrame:
    """Compute the share of surviving accounts with multiple orders per acquisition channel."""
    order_counts = shop.derived(customer_totals).select("customer_id", "orders")
    counts_by_channel_id = (
        survivors(shop.customers, "acquisition_channel_id")
        .join(order_counts, "customer_id", "left")
        .groupBy(F.col("acquisition_channel_id").alias("channel_id"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("orders") > 1).alias("repeaters"),
        )
    )
    counts_by_channel_name = sum_by_label(
        counts_by_channel_id.join(shop.channels, "channel_id", "left"),
        "channel_name",
        customers=F.sum("customers"),
        repeaters=F.sum("repeaters"),
    )
    repeat_rate = ratio("repeaters", "customers", RATE_TYPE).alias(
        "repeat_purchase_rate"
    )
    return counts_by_channel_name.select(
        "channel_name", "customers", repeat_rate
    ).orderBy(F.desc("repeat_purchase_rate"), "channel_name")


def _with_previous_order_date(orders: DataFrame) -> DataFrame:
    """Add the customer's ``previous`` order date. One task processes all of a customer's rows."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "order_date", "order_id"
    )
    previous_date = F.lag("order_date").over(customer_window).alias("previous")
    return spread(orders, "customer_id").select(*_ORDER_DATE_COLUMNS, previous_date)


def _with_previous_order_date_skewed(orders: DataFrame) -> DataFrame:
    """Like :func:`_with_previous_order_date`, but skew-tolerant at the cost of extra shuffles.

    Only the lowest order ID per customer and date needs an earlier date; every other order follows
    one on the same date. The window therefore runs over distinct order dates, which bounds the
    partition size even for high-volume customers such as resellers.
    """
    order_date = F.col("order_date")
    first_daily_orders = (
        orders.groupBy("customer_id", "order_date")
        .agg(F.min("order_id").alias("order_id"))
        .select(
            "order_id",
            F.lit(True).alias("opens_day"),
            F.lag(order_date)
            .over(Window.partitionBy("customer_id").orderBy(order_date))
            .alias("earlier_day"),
        )
    )
    previous_date = (
        F.when(F.col("opens_day"), F.col("earlier_day"))
        .otherwise(order_date)
        .alias("previous")
    )
    return orders.join(first_daily_orders, "order_id", "left").select(
        *_ORDER_DATE_COLUMNS, previous_date
    )


def purchase_cadence(shop: Shop) -> DataFrame:
    """Compute the days between each customer's consecutive cleaned order rows, longest gaps first.

    Most orders are sequenced with a single window. Hot keys and null customer IDs use the
    skew-tolerant path, as do all orders if a null or duplicate order ID makes ordering ambiguous.
    """
    order_date = F.col("order_date")
    gap_column = "days_since_previous_order"
    dated_orders = shop.orders.filter(order_date.isNotNull())
    is_skewed = F.isnull("customer_id") | F.col("customer_id").isin(
        find_hot_keys(dated_orders, "customer_id")
    )
    # The weights join already co-locates rows by order ID.
    has_invalid_id = F.count("order_id").over(Window.partitionBy("order_id")) != 1
    special_case_orders = checkpoint(
        shop.derived(weighted_orders)
        .filter(order_date.isNotNull())
        .select(
            *_ORDER_DATE_COLUMNS,
            (F.col("clean_rows") - 1).alias("copy_no"),
            has_invalid_id.alias("bad_id"),
        )
        .filter(is_skewed | F.col("bad_id") | (F.col("copy_no") > 0))
    )
    if special_case_orders.filter("bad_id").isEmpty():
        first_rows = _with_previous_order_date(
            dated_orders.filter(~is_skewed)
        ).unionByName(
            _with_previous_order_date_skewed(special_case_orders.filter(is_skewed))
        )
    else:
        first_rows = _with_previous_order_date_skewed(dated_orders)
    duplicate_rows = explode_sequence(
        special_case_orders.drop("bad_id"), "copy_no"
    ).withColumn("previous", order_date)
    return (
        first_rows.unionByName(duplicate_rows, allowMissingColumns=True)
        .filter(F.isnotnull("previous"))
        .withColumn(gap_column, F.datediff(order_date, "previous"))
        .orderBy(F.desc(gap_column), "customer_id", "order_id", "copy_no")
        .select(
            F.col("customer_id").alias("customer_id_clean"),
            "order_id",
            order_date,
            # Derive this from the gap to avoid carrying an extra column through the sort.
            F.date_sub(order_date, gap_column).alias("previous_order_date"),
            gap_column,
        )
    )


def merged_customer_value(shop: Shop, mapping: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by the ``survivor_id`` that each ``customer_id`` maps to."""
    account_totals = (
        get_orders_with_net_revenue(shop)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("order_total_gbp").alias("gross"),
            F.sum("net_revenue_gbp").alias("net"),
        )
    )
    return (
        mapping.join(account_totals, "customer_id", "left")
        .groupBy(F.col("survivor_id").alias("customer_id"))
        .agg(
            F.count("*").alias("accounts"),
            coalesce_zero(F.sum("orders")).alias("orders"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            coalesce_zero(total("gross")).alias("gross_revenue_gbp"),
            coalesce_zero(total("net")).alias("net_revenue_gbp"),
        )
    )


def time_to_second_order(shop: Shop, as_of: date = date(2025, 12, 31)) -> DataFrame:
    """Compute the Kaplan-Meier probability of a second order within N days per acquisition channel.

    Uses surviving accounts and their own orders up to ``as_of``. Customers with one order are
    right-censored: at risk until that date and excluded afterwards. Returns one row per channel
    and observed duration. Windows run at daily grain, so the date range bounds their size.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    second_order_date = F.when(F.col("count") > 1, F.col("order_date")).otherwise(
        F.lead("order_date").over(customer_window)
    )
    first_orders = (
        shop.orders.filter(F.col("order_date") <= as_of)
        .groupBy("customer_id", "order_date")
        .count()
        .withColumns(
            {
                "second_order": second_order_date,
                "day_no": F.row_number().over(customer_window),
            }
        )
        .filter(F.col("day_no") == 1)
    )
    channel_column = "acquisition_channel_id"
    repeat_count = F.col("repeated")
    duration = F.datediff(F.coalesce("second_order", F.lit(as_of)), "order_date")
    at_risk_window = Window.partitionBy(channel_column).orderBy(F.desc("duration_days"))
    survival_window = Window.partitionBy(channel_column).orderBy("duration_days")
    survival_probability = F.product(1 - repeat_count / F.col("at_risk")).over(
        survival_window
    )
    return (
        first_orders.join(survivors(shop.customers, channel_column), "customer_id")
        .groupBy(channel_column, duration.alias("duration_days"))
        .agg(F.count("*").alias("customers"), F.count("second_order").alias("repeated"))
        .select(
            channel_column,
            "duration_days",
            F.sum("customers").over(at_risk_window).alias("at_risk"),
            repeat_count,
            (F.col("customers") - repeat_count).alias("censored"),
        )
        .withColumn("repeat_probability", 1 - survival_probability)
    )
