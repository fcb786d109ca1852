"""Cross-table reconciliation checks for orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.order_totals import order_net_revenue, get_weighted_orders
from tillroll.functions import rules
from tillroll.functions.dates import month_label, month_start
from tillroll.functions.numbers import TOTAL_TYPE, coalesce_zero, total
from tillroll.sources.shop import Shop


def order_total_reconciliation(shop: Shop) -> DataFrame:
    """Find order header totals that do not match the aggregated line items, treating null as 0."""
    line_totals = shop.items.groupBy("order_id").agg(
        F.sum("quantity").alias("line_units"),
        F.sum(rules.line_value()).alias("line_value"),
        F.sum("discount_gbp").alias("line_discount"),
        F.sum("line_total_gbp").alias("line_total"),
    )

    def build_check(name: str, stated: str, computed: Column | str) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            coalesce_zero(stated).cast(TOTAL_TYPE).alias("stated_value"),
            coalesce_zero(computed).cast(TOTAL_TYPE).alias("computed_value"),
        )

    checks = F.array(
        build_check("units", "total_units", "line_units"),
        build_check("subtotal", "subtotal_gbp", "line_value"),
        build_check("discount", "discount_gbp", "line_discount"),
        build_check(
            "total",
            "order_total_gbp",
            coalesce_zero("line_total") + coalesce_zero("shipping_fee_gbp"),
        ),
    )
    return (
        shop.orders.join(line_totals, "order_id", "left")
        .select("order_id", F.inline(checks))
        .withColumn("difference", F.col("stated_value") - F.col("computed_value"))
        .filter(F.col("difference") != 0)
    )


def refund_reconciliation(shop: Shop) -> DataFrame:
    """Find orders whose payment refunds differ from the refunds granted on their returns."""
    payment_refunds = shop.payments.select(
        "order_id", F.col("refund_amount_gbp").alias("booked")
    )
    return_refunds = shop.returns.filter(rules.return_refunded()).select(
        "order_id", F.col("refund_gbp").alias("granted")
    )
    payment_refund_total = F.col("payment_refund_gbp")
    return_refund_total = F.col("return_refund_gbp")
    mismatches = (
        payment_refunds.filter(F.col("booked") != 0)
        .unionByName(return_refunds, allowMissingColumns=True)
        .filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            coalesce_zero(total("booked")).alias("payment_refund_gbp"),
            coalesce_zero(total("granted")).alias("return_refund_gbp"),
        )
        .filter(payment_refund_total != return_refund_total)
    )
    mismatch_type = (
        F.when(return_refund_total == 0, "refund_without_return")
        .when(payment_refund_total == 0, "return_without_refund")
        .otherwise("amounts_differ")
    )
    return mismatches.join(shop.orders, "order_id", "left").select(
        "order_id",
        "order_status",
        payment_refund_total,
        return_refund_total,
        (payment_refund_total - return_refund_total).alias("difference_gbp"),
        mismatch_type.alias("finding"),
    )


def revenue_overstatement(shop: Shop) -> DataFrame:
    """Compute monthly gross and net revenue overstatement from duplicate rows in the cleaned view.

    This is the difference between the monthly KPIs and totals that count each order once.
    """

    def compute_overstatement(view_amount: str, order_amount: Column | str) -> Column:
        return coalesce_zero(total(view_amount)) - coalesce_zero(total(order_amount))

    return (
        get_weighted_orders(shop)
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("clean_rows") > 1).alias("repeated_orders"),
            compute_overstatement("gross_revenue_gbp", "order_total_gbp").alias(
                "gross_overstated_gbp"
            ),
            compute_overstatement("net_revenue_gbp", order_net_revenue()).alias(
                "net_overstated_gbp"
            ),
        )
        .withColumn("order_month", month_label("order_month"))
        .orderBy("order_month")
    )
