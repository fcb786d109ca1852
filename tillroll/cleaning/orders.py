"""Row-level views of orders joined to their payments and shipments.

An order with p payments and s shipments fans out to max(p, 1) x max(s, 1) rows in
:func:`order_quality_flags`, and max(p, 1) times as many in :func:`orders_clean`. Reports avoid
materialising these rows by using the weights in :mod:`tillroll.cleaning.order_totals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.customers import with_merged_accounts
from tillroll.functions import rules
from tillroll.functions.numbers import flag, coalesce_zero
from tillroll.operators.joins import find_hot_keys, salted_left_join
from tillroll.operators.ordering import SkewAwareWindow
from tillroll.operators.rows import union_all
from tillroll.session import checkpoint, run_concurrently
from tillroll.sources.shop import Shop

QUALITY_FLAGS = {
    "refund_mismatch_flag": rules.over_refunded,
    "negative_ship_lag_flag": rules.shipped_before_order,
    "delivery_sequence_flag": rules.delivered_before_shipped,
    "cancelled_but_paid_flag": rules.cancelled_but_paid,
}

# Columns that uniquely identify a cleaned row within an order.
_ROW_ID_COLUMNS = ("payment_id", "checked_payment_id", "shipment_id")


def _find_skewed_orders(shop: Shop) -> dict[str, list[int]]:
    """Return the hot ``order_id`` keys in payments and in shipments, keyed by table name."""
    return run_concurrently(
        shop.spark,
        lambda table_name: find_hot_keys(shop.table(table_name), "order_id"),
        ["payments", "shipments"],
    )


def _with_payments_and_shipments(shop: Shop, orders: DataFrame) -> DataFrame:
    for table_name, hot_keys in shop.derived(_find_skewed_orders).items():
        orders = salted_left_join(orders, shop.table(table_name), "order_id", hot_keys)
    return orders


def order_quality_flags(shop: Shop) -> DataFrame:
    """Return one row per order, payment and shipment combination, with four 0/1 quality flags."""
    return _with_payments_and_shipments(shop, shop.orders).select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "channel_id",
        "order_total_gbp",
        "payment_status",
        "amount_paid_gbp",
        "refund_amount_gbp",
        "shipped_date",
        "delivered_date",
        *(flag(rule()).alias(name) for name, rule in QUALITY_FLAGS.items()),
    )


def orders_clean(shop: Shop, merge_duplicates: bool = False) -> DataFrame:
    """Return orders with trimmed locations, filled payment nulls, net revenue and a review flag.

    Each payment appears once for every quality-flag row of its order, and that row determines the
    review flag. Net revenue is 0 for a failed payment, otherwise the order total minus the refund.
    ``customer_id_clean`` is the original customer id or, with ``merge_duplicates``, the id of the
    surviving account for that customer's email.
    """
    orders = with_merged_accounts(shop).orders if merge_duplicates else shop.orders
    return _build_clean_rows(shop, orders).drop(*_ROW_ID_COLUMNS)


def _build_clean_rows(shop: Shop, orders: DataFrame) -> DataFrame:
    refund_checks = shop.payments.select(
        "order_id",
        F.col("payment_id").alias("checked_payment_id"),
        rules.over_refunded().alias("over_refunded"),
    )
    hot_keys = shop.derived(_find_skewed_orders)["payments"]
    orders_with_checks = salted_left_join(orders, refund_checks, "order_id", hot_keys)

    refund = coalesce_zero("refund_amount_gbp")
    net_revenue = F.when(rules.payment_failed(), 0).otherwise(
        F.col("order_total_gbp") - refund
    )
    has_invalid_dates = rules.shipped_before_order() | rules.delivered_before_shipped()
    return _with_payments_and_shipments(shop, orders_with_checks).select(
        "order_id",
        F.col("customer_id").alias("customer_id_clean"),
        "order_date",
        "order_status",
        "channel_id",
        F.trim("ship_city").alias("ship_city_clean"),
        F.trim("ship_region").alias("ship_region_clean"),
        "total_units",
        "subtotal_gbp",
        "discount_gbp",
        "shipping_fee_gbp",
        "order_total_gbp",
        F.coalesce("payment_status", F.lit("Unknown")).alias("payment_status"),
        coalesce_zero("amount_paid_gbp").alias("amount_paid_gbp"),
        refund.alias("refund_amount_gbp"),
        net_revenue.alias("net_revenue_gbp"),
        flag(F.col("over_refunded") | has_invalid_dates).alias("needs_review_flag"),
        *_ROW_ID_COLUMNS,
    )


def order_customer_sequence(shop: Shop) -> DataFrame:
    """Return the rows of :func:`orders_clean`, numbered per customer by date and order id.

    Orders with a null customer id share one window partition. That partition and those of large
    resellers are split across tasks to handle skew. The cleaning joins run only once.
    """
    clean_rows = _build_clean_rows(shop, shop.orders)
    sequence_column = "customer_order_sequence"
    partition_columns = ["customer_id_clean"]
    sort_columns = ["order_date", "order_id"]
    value_columns = [
        "payment_status",
        "amount_paid_gbp",
        "refund_amount_gbp",
        "needs_review_flag",
    ]
    tiebreak_columns = [*value_columns, *_ROW_ID_COLUMNS]
    if any(shop.derived(_find_skewed_orders).values()):
        clean_rows = checkpoint(clean_rows)
        window = SkewAwareWindow(
            clean_rows, [*sort_columns, *tiebreak_columns], partition_columns
        )
        return window.row_number(clean_rows, sequence_column).drop(*_ROW_ID_COLUMNS)

    # No single order needs splitting, so range boundaries can be computed from the orders alone.
    # Their payment and shipment counts give the row offset at each boundary.
    orders = shop.orders.withColumnRenamed("customer_id", "customer_id_clean")
    row_counts = _with_clean_row_counts(shop, orders, sequence_column)
    window = SkewAwareWindow(orders, sort_columns, partition_columns)
    return window.running_totals(
        clean_rows, tiebreak_columns, row_counts, **{sequence_column: F.lit(1)}
    ).drop(*_ROW_ID_COLUMNS)


def _with_clean_row_counts(
    shop: Shop, orders: DataFrame, count_column: str
) -> DataFrame:
    """Add each order's cleaned row count, reading only ``order_id`` from the child tables."""
    child_rows = union_all(
        shop.table(table_name).select(
            "order_id", F.lit(table_name == "payments").alias("is_payment")
        )
        for table_name in ("payments", "shipments")
    )
    payment_count = F.greatest(F.count_if("is_payment"), F.lit(1))
    shipment_count = F.greatest(F.count_if(~F.col("is_payment")), F.lit(1))
    row_counts = child_rows.groupBy("order_id").agg(
        (payment_count * payment_count * shipment_count).alias(count_column)
    )
    return orders.join(
        row_counts.filter(F.col(count_column) > 1), "order_id", "left"
    ).fillna(1, [count_column])
