"""Validate reviews against the purchases they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.session import checkpoint
from tillroll.sources.shop import Shop

_PURCHASE_KEYS = ["order_id", "product_id"]


def unverified_reviews(shop: Shop) -> DataFrame:
    """Return reviews that match no purchase or are duplicates, with the first failed check."""
    reviews = checkpoint(_validate_against_orders(shop))
    reason = F.coalesce(
        "order_fault",
        F.when(F.isnull("bought"), "product_not_in_order"),
        "date_fault",
        F.when(F.col("review_id") > F.col("first_review_id"), "posted_twice"),
    )
    return (
        join_lookup(
            reviews,
            _find_reviewed_purchases(shop.items, reviews),
            _PURCHASE_KEYS,
            "left",
        )
        .select("review_id", *_PURCHASE_KEYS, "customer_id", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def _validate_against_orders(shop: Shop) -> DataFrame:
    """Return each review with its order-level validation errors, if any."""
    orders = shop.orders.select(
        "order_id", F.struct("customer_id", "order_date").alias("placed")
    )
    order_error = F.when(F.isnull("placed"), "no_order").when(
        F.col("customer_id") != F.col("placed.customer_id"), "other_customer"
    )
    date_error = F.when(
        F.col("review_date") < F.col("placed.order_date"), "before_order"
    )
    return (
        shop.reviews.join(orders, "order_id", "left")
        .withColumns({"order_fault": order_error, "date_fault": date_error})
        .select(
            "review_id", *_PURCHASE_KEYS, "customer_id", "order_fault", "date_fault"
        )
    )


def _find_reviewed_purchases(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return (order, product) pairs both purchased and reviewed, with the first valid review ID."""
    is_valid = F.isnull("order_fault") & F.isnull("date_fault")
    review_keys = reviews.select(
        *_PURCHASE_KEYS, F.when(is_valid, F.col("review_id")).alias("sound_id")
    )
    return (
        items.select(*_PURCHASE_KEYS, F.lit(True).alias("is_line"))
        .unionByName(
            review_keys.withColumn("is_line", F.lit(False)), allowMissingColumns=True
        )
        .dropna(subset=_PURCHASE_KEYS)
        .groupBy(*_PURCHASE_KEYS)
        .agg(
            F.bool_or("is_line").alias("bought"),
            F.bool_or(~F.col("is_line")).alias("reviewed"),
            F.min("sound_id").alias("first_review_id"),
        )
        .filter(F.col("bought") & F.col("reviewed"))
    )
