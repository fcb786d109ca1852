"""Mergeable quantile sketches for non-negative values, stored as DataFrame rows.

A sketch counts values in buckets that grow by 1% (DDSketch; Masson, Rim and Lee, 2019). Its size
scales with the logarithm of the value range, not the row count. Sketches merge by summing counts,
so quantile estimates are independent of partitioning and at most 1% above the exact value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_GROWTH = 1.01


def build_sketch(df: DataFrame, groups: Sequence[str], value_col: str) -> DataFrame:
    """Count non-null values per group and ``bucket``, identifying buckets by their upper bound."""
    upper_bound = F.pow(F.lit(BUCKET_GROWTH), F.ceil(F.log(BUCKET_GROWTH, value_col)))
    bucket = F.when(F.col(value_col) > 0, upper_bound).otherwise(0.0).alias("bucket")
    return df.filter(F.col(value_col).isNotNull()).groupBy(*groups, bucket).count()


def merge(sketches: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one per group."""
    return sketches.groupBy(*groups, "bucket").agg(F.sum("count").alias("count"))


def compute_quantiles(
    sketches: DataFrame, groups: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's ``count`` and a quantile column for each named probability in [0, 1]."""

    def quantile_at(probability: float) -> Column:
        def accumulate(acc: Column, bucket: Column) -> Column:
            next_acc = bucket.withField("count", acc["count"] + bucket["count"])
            return F.when(
                acc["count"] / F.col("count") < probability, next_acc
            ).otherwise(acc)

        remaining_buckets = F.slice("buckets", 2, F.size("buckets"))
        return F.aggregate(remaining_buckets, F.get("buckets", 0), accumulate)["bucket"]

    buckets = F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets")
    histograms = (
        merge(sketches, groups)
        .groupBy(*groups)
        .agg(F.sum("count").alias("count"), buckets)
    )
    return histograms.select(
        *groups,
        "count",
        *(quantile_at(p).alias(name) for name, p in probabilities.items()),
    )
