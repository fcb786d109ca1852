"""Distinguish true duplicate orders from false positives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.order_totals import aggregate_payments_by_order
from tillroll.functions.numbers import coalesce_zero
from tillroll.functions.rules import DUPLICATE_ORDER_KEY
from tillroll.operators.joins import join_lookup
from tillroll.reports.anomalies import find_duplicate_groups
from tillroll.session import checkpoint
from tillroll.sources.shop import Shop


def duplicate_order_resolution(shop: Shop) -> DataFrame:
    """Pair each likely duplicate with its original, flagging matching lines and double charges.

    Orders are duplicates if customer, date and total are non-null and equal. The order with the
    lowest ID is the original, and each duplicate is compared only with that order.
    """
    eligible_orders = shop.orders.dropna(subset=list(DUPLICATE_ORDER_KEY))
    candidates = checkpoint(
        join_lookup(
            eligible_orders, find_duplicate_groups(eligible_orders), DUPLICATE_ORDER_KEY
        ).select(
            "order_id",
            F.col("first_order_id").alias("original_order_id"),
            "order_total_gbp",
        )
    )
    candidate_metrics = checkpoint(
        candidates.join(
            _compute_basket_overlaps(shop.items, candidates), "order_id", "left"
        )
        .join(aggregate_payments_by_order(shop), "order_id", "left")
        .select(
            *candidates.columns,
            coalesce_zero("entries").alias("entries"),
            coalesce_zero("shared_entries").alias("shared_entries"),
            (coalesce_zero("paid_gbp") > coalesce_zero("refunded_gbp")).alias(
                "charged"
            ),
        )
    )

    originals = candidate_metrics.filter(_is_original()).select(
        "original_order_id", F.struct("entries", "charged").alias("original")
    )
    shared_count = F.col("shared_entries")
    same_lines = (shared_count == F.col("entries")) & (
        shared_count == F.col("original.entries")
    )
    both_charged = F.col("charged") & F.col("original.charged")
    return (
        candidate_metrics.filter(~_is_original())
        .join(originals, "original_order_id")
        .withColumns({"same_lines": same_lines, "both_charged": both_charged})
        .select(*candidates.columns, "same_lines", "both_charged")
    )


def _is_original() -> Column:
    return F.col("order_id") == F.col("original_order_id")


def _compute_basket_overlaps(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each order's basket entries and how many also appear in its original order.

    An entry is a (product, quantity, line count) tuple. Counting shared entries compares two
    baskets exactly without collecting either into a single row.
    """
    join_keys = ["original_order_id", "product_id", "quantity", "times"]
    entries = (
        join_lookup(items, candidates, ["order_id"])
        .groupBy("order_id", "original_order_id", "product_id", "quantity")
        .agg(F.count("*").alias("times"))
    )
    original_entries = entries.filter(_is_original()).select(
        *join_keys, F.lit(True).alias("shared")
    )
    return (
        join_lookup(entries, original_entries, join_keys, "left")
        .groupBy("order_id")
        .agg(F.count("*").alias("entries"), F.count("shared").alias("shared_entries"))
    )
