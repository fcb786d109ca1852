"""Streaming payment alerts and failure rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.numbers import RATE_TYPE, ratio
from tillroll.operators.rows import key_range_filter
from tillroll.streaming.job import StreamJob


def payment_alerts(job: StreamJob) -> DataFrame:
    """Append an alert for each inconsistency between an incoming payment and its stored order."""

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        orders_df = job.stored("shop_orders").filter(
            key_range_filter(batch_df, "order_id")
        )
        job.append_batch(
            "payment_alerts", _build_payment_alerts(batch_df, orders_df), batch_id
        )

    payments_df = job.stream("payments").drop("payment_date", "payment_method")
    job.for_each_batch(payments_df, write_alerts)
    return job.appended(
        "payment_alerts",
        _build_payment_alerts(payments_df, job.stored("shop_orders")).schema,
    )


def _build_payment_alerts(payments_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    alert = rules.explode_matching_conditions(
        refund_exceeds_paid=rules.over_refunded(),
        failed_but_charged=rules.failed_but_charged(),
        cancelled_but_paid=rules.cancelled_but_paid(),
    )
    amount_columns = ("amount_paid_gbp", "refund_amount_gbp", "order_total_gbp")
    matched_df = payments_df.join(orders_df, "order_id")
    return matched_df.select(
        "payment_id", alert.alias("alert"), "order_id", *amount_columns
    )


def payment_failure_rates(job: StreamJob) -> DataFrame:
    """Maintain the failure rate per payment method over 24-hour windows sliding every 6 hours."""
    payment_method = rules.payment_method().alias("payment_method")
    failure_rates_df = (
        job.stream("payments")
        .select("payment_date", payment_method, rules.payment_failed().alias("failed"))
        .groupBy(F.window("payment_date", "24 hours", "6 hours"), "payment_method")
        .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failed"))
        .select(
            F.col("window.start").alias("window_start"),
            "payment_method",
            "attempts",
            "failed",
            ratio("failed", "attempts", RATE_TYPE).alias("failure_rate"),
        )
    )
    return job.upsert_into(
        "failure_rates", failure_rates_df, ["window_start", "payment_method"]
    )
