"""Profile the raw tables for row counts, missing values and business rule violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.numbers import flag
from tillroll.functions.text import is_missing, match_key, normalised
from tillroll.operators.rows import union_all
from tillroll.sources.shop import Shop


def count_rows(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return each table's name and ``row_count``, including empty tables."""
    return union_all(
        df.select(F.lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def row_counts(shop: Shop) -> DataFrame:
    """Count the rows in each of the ten tables."""
    return count_rows(shop.tables(), "table_name")


def _count_missing(df: DataFrame, **columns: str) -> DataFrame:
    """Count null or blank values per column. An empty table yields null counts rather than zero."""
    return df.agg(
        *(F.sum(flag(is_missing(c))).alias(name) for name, c in columns.items())
    )


def missing_customer_fields(shop: Shop) -> DataFrame:
    """Count missing values in the customer city and email columns."""
    return _count_missing(
        shop.customers, customers_missing_city="city", customers_missing_email="email"
    )


def missing_payment_method(shop: Shop) -> DataFrame:
    """Count payments with a missing payment method."""
    return _count_missing(shop.payments, payments_missing_method="payment_method")


def missing_review_text(shop: Shop) -> DataFrame:
    """Count reviews with missing text."""
    return _count_missing(shop.reviews, reviews_missing_text="review_text")


def duplicate_emails(shop: Shop) -> DataFrame:
    """Find duplicate emails, most frequent first. Null and blank each count as a separate value."""
    return (
        shop.customers.groupBy(match_key("email").alias("email_key"))
        .agg(
            F.min(normalised("email")).alias("email_norm"),
            F.count("*").alias("duplicate_count"),
        )
        .filter(F.col("duplicate_count") > 1)
        .drop("email_key")
        .orderBy(F.desc("duplicate_count"), "email_norm")
    )


def category_name_mismatches(shop: Shop) -> DataFrame:
    """Find categories whose raw and canonical names differ, ignoring case, accents and padding."""
    is_mismatch = match_key("category_name") != match_key("category_name_raw")
    return shop.categories.filter(is_mismatch).select(
        "category_id", "category_name", "category_name_raw"
    )


def payment_exceptions(shop: Shop) -> DataFrame:
    """Find payments for existing orders that were over-refunded or charged despite failing."""
    invalid_payments = shop.payments.filter(
        rules.over_refunded() | rules.failed_but_charged()
    )
    return invalid_payments.join(shop.orders, "order_id").select(
        "order_id",
        "amount_paid_gbp",
        "refund_amount_gbp",
        "order_total_gbp",
        "payment_status",
    )


def shipping_sequence_exceptions(shop: Shop) -> DataFrame:
    """Find shipments dispatched before the order date or delivered before the ship date."""
    return (
        shop.shipments.join(shop.orders, "order_id")
        .filter(rules.shipped_before_order() | rules.delivered_before_shipped())
        .select(
            "shipment_id", "order_id", "order_date", "shipped_date", "delivered_date"
        )
    )


def discount_exceptions(shop: Shop) -> DataFrame:
    """Find order lines whose discount exceeds the line value."""
    return shop.items.filter(F.col("discount_gbp") > rules.line_value()).select(
        "order_item_id", "order_id", "quantity", "unit_price_gbp", "discount_gbp"
    )
