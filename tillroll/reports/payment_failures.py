"""Detect spikes in the daily failure rate of each payment method."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.numbers import RATE_TYPE, ratio
from tillroll.sources.shop import Shop

# At or above twice the mean, each binomial tail term is less than half the previous one, so this
# many terms are enough for double precision.
_TAIL_TERMS = 60
_ROUNDING_TOLERANCE = 1e-12


def detect_failure_bursts(
    shop: Shop, baseline_days: int = 28, significance: float = 0.005
) -> DataFrame:
    """Find (day, method) pairs with a significant failure rate of at least twice the baseline.

    The baseline rate covers the preceding ``baseline_days``, with Laplace (add-one) smoothing.
    A one-sided binomial test against that rate must give a p-value below ``significance``. Payments
    are aggregated by day first, so the date range bounds the window partition size.
    """
    baseline_window = (
        Window.partitionBy("payment_method")
        .orderBy(F.unix_date("payment_day"))
        .rangeBetween(-baseline_days, -1)
    )
    attempts = F.col("attempts")
    failures = F.col("failed")
    smoothed_failures = F.col("baseline_failed") + 1
    smoothed_attempts = F.col("baseline_attempts") + 2
    decimal_type = "decimal(18,0)"
    rate_doubled = (
        failures.cast(decimal_type) * smoothed_attempts
        >= attempts.cast(decimal_type) * smoothed_failures * 2
    )
    p_value = _binomial_tail(attempts, failures, smoothed_failures / smoothed_attempts)
    return (
        shop.payments.groupBy(
            F.col("payment_date").cast("date").alias("payment_day"),
            rules.payment_method().alias("payment_method"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(rules.payment_failed()).alias("failed"),
        )
        .filter(F.isnotnull("payment_day"))
        .withColumns(
            {
                f"baseline_{name}": F.sum(name).over(baseline_window)
                for name in ("attempts", "failed")
            }
        )
        .filter(
            F.when(rate_doubled, p_value < significance * (1 - _ROUNDING_TOLERANCE))
        )
        .withColumn("failure_rate", ratio(failures, attempts, RATE_TYPE))
        .withColumn(
            "usual_rate", ratio(smoothed_failures, smoothed_attempts, RATE_TYPE)
        )
    )


def _binomial_tail(n: Column, k: Column, p: Column) -> Column:
    """Compute P(X >= k) for X ~ Binomial(n, p). Assumes k is at least twice the mean."""
    log_n_choose_k = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = F.exp(log_n_choose_k + k * F.log(p) + (n - k) * F.log1p(-p))
    descending_indices = F.sequence(F.least(n, k + _TAIL_TERMS), k)
    return pmf_at_k * F.aggregate(
        descending_indices,
        F.lit(0.0),
        lambda acc, i: 1 + acc * (n - i) / (i + 1) * p / (1 - p),
    )


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) to double precision: directly for n <= 20, otherwise by Stirling's series."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)
