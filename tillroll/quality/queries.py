"""Entry points for data quality checks on the tables or CSV export in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.quality import (
    integrity,
    order_copies,
    profile,
    reconciliation,
    reviews,
    settlement,
)
from tillroll.sources.csv_files import read_export
from tillroll.sources.shop import Shop


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the CSV export."""
    return integrity.primary_key_violations(read_export(spark, data_dir))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CSV fields that do not conform to their declared type."""
    return integrity.type_violations(read_export(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row."""
    return integrity.foreign_key_violations(Shop.from_parquet(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table."""
    return profile.row_counts(Shop.from_parquet(spark, data_dir))


def missing_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the customer city and email columns."""
    return profile.missing_customer_fields(Shop.from_parquet(spark, data_dir))


def missing_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments with a missing payment method."""
    return profile.missing_payment_method(Shop.from_parquet(spark, data_dir))


def missing_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with missing text."""
    return profile.missing_review_text(Shop.from_parquet(spark, data_dir))


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails shared by multiple accounts."""
    return profile.duplicate_emails(Shop.from_parquet(spark, data_dir))


def category_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories whose raw and canonical names differ."""
    return profile.category_name_mismatches(Shop.from_parquet(spark, data_dir))


def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that were over-refunded or charged despite failing."""
    return profile.payment_exceptions(Shop.from_parquet(spark, data_dir))


def shipping_sequence_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose order, ship and delivery dates are out of sequence."""
    return profile.shipping_sequence_exceptions(Shop.from_parquet(spark, data_dir))


def discount_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose discount exceeds the line value."""
    return profile.discount_exceptions(Shop.from_parquet(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order header totals that do not match the aggregated line items."""
    return reconciliation.order_total_reconciliation(Shop.from_parquet(spark, data_dir))


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose refund totals differ between payments and returns."""
    return reconciliation.refund_reconciliation(Shop.from_parquet(spark, data_dir))


def duplicate_order_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each likely duplicate order with its original."""
    return order_copies.duplicate_order_resolution(Shop.from_parquet(spark, data_dir))


def unverified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that are duplicates or have no matching purchase."""
    return reviews.unverified_reviews(Shop.from_parquet(spark, data_dir))


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue overstatement caused by duplicate rows in the cleaned view."""
    return reconciliation.revenue_overstatement(Shop.from_parquet(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts charged more than once for the same order."""
    return settlement.duplicate_payments(Shop.from_parquet(spark, data_dir))


def underpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were dispatched without being paid in full."""
    return settlement.underpaid_orders(Shop.from_parquet(spark, data_dir))


def return_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that are inconsistent with the order line they reference."""
    return settlement.return_exceptions(Shop.from_parquet(spark, data_dir))
