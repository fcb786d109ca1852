"""Settlement checks for duplicate charges, underpayments and invalid refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.numbers import TOTAL_TYPE, coalesce_zero, total
from tillroll.operators.joins import join_lookup
from tillroll.sources.shop import Shop


def duplicate_payments(shop: Shop) -> DataFrame:
    """Return amounts charged more than once for an order, with the sum of the duplicate charges."""
    charges = shop.payments.filter(F.isnotnull("order_id") & rules.payment_charged())
    duplicate_amount = F.col("amount_paid_gbp") * (F.col("charges") - 1)
    return (
        charges.groupBy("order_id", "amount_paid_gbp")
        .agg(
            F.min("payment_id").alias("first_payment_id"), F.count("*").alias("charges")
        )
        .filter(F.col("charges") > 1)
        .withColumn("repeated_gbp", duplicate_amount.cast(TOTAL_TYPE))
    )


def underpaid_orders(shop: Shop) -> DataFrame:
    """Return dispatched orders whose non-failed payments sum to less than the order total."""
    payment_totals = (
        shop.payments.filter(rules.payment_charged())
        .groupBy("order_id")
        .agg(total("amount_paid_gbp").alias("received_gbp"))
    )
    dispatched_orders = (
        shop.shipments.filter(F.isnotnull("shipped_date"))
        .groupBy("order_id")
        .agg(F.min("shipped_date").alias("first_shipped_date"))
    )
    return (
        shop.orders.select("order_id", "customer_id", "order_total_gbp")
        .join(dispatched_orders, "order_id")
        .join(payment_totals, "order_id", "left")
        .withColumn("received_gbp", coalesce_zero("received_gbp"))
        .withColumn("shortfall_gbp", F.col("order_total_gbp") - F.col("received_gbp"))
        .filter(F.col("shortfall_gbp") > 0)
    )


def return_exceptions(shop: Shop) -> DataFrame:
    """Validate each return against its order line, emitting one row per failed check."""
    refunded_amount = F.when(rules.return_refunded(), F.col("refund_gbp"))
    returned_lines = (
        shop.returns.groupBy("order_item_id")
        .agg(F.sum(refunded_amount).alias("line_refunds"))
        .join(shop.items, "order_item_id")
        .join(shop.orders, "order_id", "left")
        .select(
            "order_item_id",
            "order_date",
            F.col("order_id").alias("line_order_id"),
            (F.col("line_refunds") > F.col("line_total_gbp")).alias("over_refunded"),
        )
    )
    finding = rules.explode_matching_conditions(
        other_order=F.col("order_id") != F.col("line_order_id"),
        before_order=F.col("return_date") < F.col("order_date"),
        refunds_exceed_line=F.col("over_refunded") & (refunded_amount > 0),
    )
    return join_lookup(shop.returns, returned_lines, ["order_item_id"]).select(
        "return_id", finding.alias("finding"), "order_id", "order_item_id", "refund_gbp"
    )
