"""Order-level ledger and status history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.order_totals import (
    get_orders_with_net_revenue,
    aggregate_shipments_by_order,
)
from tillroll.functions import rules
from tillroll.functions.numbers import TOTAL_TYPE, flag, coalesce_zero
from tillroll.functions.text import fold
from tillroll.operators.ordering import SkewAwareWindow
from tillroll.operators.rows import get_latest_per_key
from tillroll.reports.sales import ORDER_SUMMARY_COLUMNS
from tillroll.session import checkpoint
from tillroll.sources.shop import Shop


def order_ledger(shop: Shop) -> DataFrame:
    """Return exactly one row per order, aggregating its lines, payments, shipments and returns."""
    line_counts = shop.items.groupBy("order_id").agg(F.count("*").alias("line_count"))
    return_counts = shop.returns.groupBy("order_id").agg(
        F.count("*").alias("return_count")
    )
    count_columns = ("line_count", "payment_count", "shipment_count", "return_count")
    needs_review = (
        F.col("any_over_refunded")
        | rules.shipped_before_order("first_shipped_date")
        | F.col("any_delivered_before_shipped")
    )
    return (
        get_orders_with_net_revenue(shop)
        .join(aggregate_shipments_by_order(shop), "order_id", "left")
        .join(line_counts, "order_id", "left")
        .join(return_counts, "order_id", "left")
        .select(
            *ORDER_SUMMARY_COLUMNS,
            *(coalesce_zero(name).alias(name) for name in count_columns),
            coalesce_zero("paid_gbp").cast(TOTAL_TYPE).alias("paid_gbp"),
            coalesce_zero("refunded_gbp").cast(TOTAL_TYPE).alias("refunded_gbp"),
            F.col("net_revenue_gbp").cast(TOTAL_TYPE),
            "first_shipped_date",
            "last_delivered_date",
            flag(needs_review).alias("needs_review_flag"),
        )
    )


def status_history(updates: DataFrame) -> DataFrame:
    """Collapse the order update feed into contiguous status periods (SCD Type 2).

    Versions are ordered by event time, not arrival time. Versions with the same timestamp are
    deduplicated by keeping the highest ``update_id``.
    """
    version_keys = ["order_id", "updated_at"]
    valid_updates = updates.select(*version_keys, "update_id", "order_status").dropna(
        subset=version_keys
    )
    order_window = SkewAwareWindow(
        valid_updates, order_by=["updated_at"], groups=["order_id"]
    )

    def checkpoint_if_split(df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` if the window is split, since a split window reads its input twice."""
        return checkpoint(df) if order_window.is_split else df

    # Wrap the status in a struct to distinguish a null status from a missing previous version.
    status = F.struct(fold("order_status").alias("folded"))
    versions = order_window.lag(
        checkpoint_if_split(
            get_latest_per_key(valid_updates, version_keys, ["update_id"])
        ),
        "previous",
        status,
    )
    status_changed = flag(~status.eqNullSafe(F.col("previous")))
    periods = (
        order_window.running_totals(
            checkpoint_if_split(versions), period_no=status_changed
        )
        .groupBy("order_id", "period_no")
        .agg(
            F.min_by("order_status", "updated_at").alias("order_status"),
            F.min("updated_at").alias("updated_at"),
            F.count("*").alias("versions"),
        )
    )
    return order_window.lead(
        checkpoint_if_split(periods), "valid_to", F.col("updated_at")
    ).select(
        "order_id",
        F.col("period_no").cast("int"),
        "order_status",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        "versions",
    )
