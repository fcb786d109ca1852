"""Order-level payment and shipment aggregates.

Child rows are aggregated by order before joining, so these joins are one-to-one regardless of how
many child rows an order has. Spark prunes any aggregates that a report does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.dates import month_start
from tillroll.functions.numbers import AMOUNT_TYPE, coalesce_zero, ratio, total
from tillroll.sources.shop import Shop

# The additive columns of `weighted_orders`.
WEIGHT_COLUMNS = (
    "orders",
    "clean_rows",
    "priced_rows",
    "gross_revenue_gbp",
    "net_revenue_gbp",
)


def aggregate_payments_by_order(shop: Shop) -> DataFrame:
    """Aggregate payment counts, amounts and flags by order id."""
    is_failed = F.col("failed")
    return (
        shop.payments.withColumn("failed", rules.payment_failed())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(is_failed).alias("failed_count"),
            F.sum("amount_paid_gbp").alias("paid_gbp"),
            F.sum("refund_amount_gbp").alias("refunded_gbp"),
            F.sum(F.when(~is_failed, F.col("refund_amount_gbp"))).alias(
                "effective_refund_gbp"
            ),
            F.bool_or(rules.over_refunded()).alias("any_over_refunded"),
            F.bool_or(rules.payment_settled()).alias("any_settled"),
        )
    )


def aggregate_shipments_by_order(shop: Shop) -> DataFrame:
    """Aggregate the shipment count, date range and quality flag by order id."""
    return shop.shipments.groupBy("order_id").agg(
        F.count("*").alias("shipment_count"),
        F.min("shipped_date").alias("first_shipped_date"),
        F.max("delivered_date").alias("last_delivered_date"),
        F.bool_or(rules.delivered_before_shipped()).alias(
            "any_delivered_before_shipped"
        ),
    )


def order_net_revenue() -> Column:
    """Compute an order's net revenue from its total and payment aggregates, without join fan-out.

    Net revenue is 0 if all payments failed. Otherwise it is the order total minus refunds on
    payments that did not fail.
    """
    all_failed = F.col("failed_count") == F.col("payment_count")
    net_of_refunds = F.col("order_total_gbp") - coalesce_zero("effective_refund_gbp")
    return F.when(all_failed, 0).otherwise(net_of_refunds)


def get_orders_with_net_revenue(shop: Shop) -> DataFrame:
    """Add payment aggregates and :func:`order_net_revenue` as ``net_revenue_gbp`` to each order."""
    orders = shop.orders.join(aggregate_payments_by_order(shop), "order_id", "left")
    return orders.withColumn("net_revenue_gbp", order_net_revenue())


def get_weighted_orders(shop: Shop) -> DataFrame:
    """Return one row per order with payment aggregates and totals over its ``orders_clean`` rows.

    ``clean_rows`` counts those rows, ``priced_rows`` counts those with a non-null total, and the two
    revenue columns are their sums. Summing :data:`WEIGHT_COLUMNS` is therefore equivalent to
    aggregating the cleaned view, but avoids a fan-out that is quadratic in the payment count.
    """
    order_total = F.col("order_total_gbp")
    failed_count = coalesce_zero("failed_count")
    payment_count = F.coalesce("payment_count", F.lit(1))
    rows_per_payment = payment_count * F.coalesce("shipment_count", F.lit(1))
    row_count = payment_count * rows_per_payment
    # If the order total is null, only failed payments have a non-null net revenue, which is 0.
    payment_net_total = F.coalesce(
        _multiply_by_count(order_total, payment_count - failed_count)
        - coalesce_zero("effective_refund_gbp"),
        F.when(failed_count > 0, 0),
    )
    multi_shipment_orders = aggregate_shipments_by_order(shop).filter(
        F.col("shipment_count") > 1
    )
    return (
        shop.orders.join(aggregate_payments_by_order(shop), "order_id", "left")
        .join(
            multi_shipment_orders.select("order_id", "shipment_count"),
            "order_id",
            "left",
        )
        .select(
            "*",
            F.lit(1).alias("orders"),
            row_count.alias("clean_rows"),
            F.when(order_total.isNotNull(), row_count).alias("priced_rows"),
            _multiply_by_count(order_total, row_count).alias("gross_revenue_gbp"),
            _multiply_by_count(payment_net_total, rows_per_payment).alias(
                "net_revenue_gbp"
            ),
        )
    )


def _multiply_by_count(amount: Column, count: Column) -> Column:
    """Return ``amount * count``, skipping slow decimal multiplication for the usual count of 1."""
    return F.when(count == 1, amount).otherwise(amount * count)


def weighted_orders(shop: Shop) -> DataFrame:
    """Select the columns of :func:`get_weighted_orders` that are shared across reports."""
    return get_weighted_orders(shop).select(
        "order_id", "customer_id", "order_date", "channel_id", *WEIGHT_COLUMNS
    )


def monthly_weights(shop: Shop) -> DataFrame:
    """Return weighted rows to sum by month or channel. A row may represent multiple orders."""
    month = month_start("order_date").alias("order_month")
    return shop.derived(weighted_orders).select(month, "channel_id", *WEIGHT_COLUMNS)


def weight_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up weighted orders to a coarser grain."""
    return [F.sum(name).alias(name) for name in WEIGHT_COLUMNS]


def revenue_aggregates() -> list[Column]:
    """Return gross revenue, net revenue and average order value aggregates over weighted rows."""
    avg_order_value = ratio(
        F.sum("gross_revenue_gbp"), F.sum("priced_rows"), AMOUNT_TYPE
    )
    return [
        total("gross_revenue_gbp").alias("gross_revenue_gbp"),
        total("net_revenue_gbp").alias("net_revenue_gbp"),
        avg_order_value.alias("avg_order_value_gbp"),
    ]
