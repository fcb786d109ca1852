"""Unsupervised fraud scoring that ranks orders by how anomalous they are.

The baseline is each signal's empirical distribution over all orders. An order's surprisal for a
signal is -ln of the fraction of orders that are at least as extreme, and its score is the sum of
its surprisals. This is outlier detection by empirical tail probabilities: it has no parameters to
tune, is independent of units, and identifies which signal drove a score.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.order_totals import aggregate_payments_by_order
from tillroll.functions import rules
from tillroll.functions.numbers import coalesce_zero
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import SkewAwareWindow
from tillroll.reports.sales import ORDER_SUMMARY_COLUMNS
from tillroll.session import checkpoint
from tillroll.sources.shop import Shop

# Signals are binned on a log scale, so even the largest amount has a bin index below 300.
BINS_PER_LOG_UNIT = 4
NEW_ACCOUNT_DAYS = 30


def order_fraud_scores(shop: Shop) -> DataFrame:
    """Return each order's fraud score, rank (most suspicious first) and top contributing signal."""
    signals = _fraud_signals()
    bins = F.array(*map(_log_bin, signals.values()))
    binned = checkpoint(
        _build_order_features(shop).select(*ORDER_SUMMARY_COLUMNS, bins.alias("bins"))
    )

    surprisals = {
        name: F.get(F.lit(bin_surprisals).cast("array<double>"), F.get("bins", index))
        for index, (name, bin_surprisals) in enumerate(
            zip(signals, _fit_bin_surprisals(binned, len(signals)))
        )
    }
    top_signal_position = F.array_position(
        F.array(*signals), F.greatest(*signals)
    ).cast("int")
    score = F.col("fraud_score")
    scored = (
        binned.withColumns(surprisals)
        .withColumn("fraud_score", sum(map(F.col, signals)))
        .withColumn(
            "main_signal",
            F.when(score > 0, F.element_at(F.lit(list(signals)), top_signal_position)),
        )
        .withColumn("descending", -score)
    )
    ranked = SkewAwareWindow(scored, ["descending", "order_id"]).row_number(
        scored, "suspicion_rank"
    )
    return ranked.select(*ORDER_SUMMARY_COLUMNS, score, "suspicion_rank", "main_signal")


def _log_bin(signal: Column) -> Column:
    return F.ceil(BINS_PER_LOG_UNIT * F.log1p(F.greatest(signal, F.lit(0)))).cast("int")


def _fraud_signals() -> dict[str, Column]:
    """Return signal expressions by name. Higher is more suspicious; null or negative counts as 0."""
    order_total = F.col("order_total_gbp").cast("double")

    def percent_of_total(amount: Column) -> Column:
        return 100 * amount.cast("double") / F.greatest(order_total, F.lit(1.0))

    other_orders_avg = F.try_divide(
        F.col("customer_spend") - order_total, F.col("customer_orders") - 1
    )
    expected_total = F.col("line_total") + coalesce_zero("shipping_fee_gbp")
    is_new_account = F.datediff("order_date", "signup_date") < NEW_ACCOUNT_DAYS
    return {
        "high_value": order_total,
        "high_value_for_customer": F.try_divide(order_total, other_orders_avg) - 1,
        "high_value_for_new_account": F.when(
            is_new_account, order_total / F.col("typical_total") - 1
        ),
        "bulk_quantity": F.col("most_units"),
        "deep_discount": 100 * F.col("deepest_discount"),
        "total_below_lines": percent_of_total(
            expected_total - F.col("order_total_gbp")
        ),
        "many_payment_attempts": F.col("payment_count") - 1,
        "failed_payments": F.col("failed_count"),
        "refunded_beyond_paid": F.col("refunded_gbp") - coalesce_zero("paid_gbp"),
        "many_returns": F.col("return_count"),
        "high_return_refunds": percent_of_total(F.col("return_refund")),
    }


def _build_order_features(shop: Shop) -> DataFrame:
    """Return one row per order with line item, payment, return and customer aggregates."""
    discount_rate = F.try_divide(
        F.col("discount_gbp").cast("double"), rules.line_value()
    )
    line_stats = shop.items.groupBy("order_id").agg(
        F.max("quantity").alias("most_units"),
        F.max(discount_rate).alias("deepest_discount"),
        F.sum("line_total_gbp").alias("line_total"),
    )
    return_stats = shop.returns.groupBy("order_id").agg(
        F.count("*").alias("return_count"), F.sum("refund_gbp").alias("return_refund")
    )
    customer_stats = (
        shop.orders.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("order_total_gbp").alias("customer_orders"),
            F.sum("order_total_gbp").alias("customer_spend"),
        )
        .join(
            shop.customers.select("customer_id", "signup_date"), "customer_id", "left"
        )
    )
    avg_order_total = shop.orders.agg(
        F.greatest(F.avg("order_total_gbp"), F.lit(1))
    ).scalar()
    return (
        join_lookup(shop.orders, customer_stats, ["customer_id"], "left")
        .join(line_stats, "order_id", "left")
        .join(aggregate_payments_by_order(shop), "order_id", "left")
        .join(return_stats, "order_id", "left")
        .withColumn("typical_total", avg_order_total)
    )


def _fit_bin_surprisals(binned: DataFrame, signal_count: int) -> list[list[float]]:
    """Compute the surprisal of each bin for every signal."""
    histograms = [Counter() for _ in range(signal_count)]
    grouped = binned.select(F.posexplode("bins").alias("signal", "bin")).groupBy(
        "signal", "bin"
    )
    for signal, bin_index, order_count in grouped.count().collect():
        histograms[signal][bin_index] = order_count

    def compute_surprisals(histogram: Counter) -> list[float]:
        descending_bins = range(max(histogram, default=-1), -1, -1)
        tail_counts = list(
            accumulate(histogram[bin_index] for bin_index in descending_bins)
        )
        return [
            math.log(histogram.total() / order_count)
            for order_count in reversed(tail_counts)
        ]

    return [compute_surprisals(histogram) for histogram in histograms]
