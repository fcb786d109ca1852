"""Subsets with a guaranteed size limit, for training samples and broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_measuring

MAX_BROADCAST_ENTRIES = 1_000_000
_BUCKETS_PER_DOUBLING = 32


def select_within_budget(
    df: DataFrame, priority: Column, budget: int, cost: Column | None = None
) -> DataFrame:
    """Select the rows with the highest positive ``priority`` whose total cost fits in ``budget``.

    A row costs 1 by default. To avoid sorting rows, priorities are bucketed in steps of 2%, costs
    are summed per bucket in one pass, and each bucket is kept or dropped as a whole.
    """
    bucket = F.floor(F.log2(priority) * _BUCKETS_PER_DOUBLING)
    bucket_costs = (
        df.groupBy(bucket).agg(F.sum(F.lit(1) if cost is None else cost)).collect()
    )
    for bucket_id, bucket_cost in sorted(bucket_costs, reverse=True):
        budget -= bucket_cost
        if budget < 0:
            return df.filter(bucket > bucket_id)
    return df


def lottery(*columns: str) -> Column:
    """Return a deterministic, hash-based sampling priority that exceeds n with probability 1/n."""
    return 2.0**62 / (
        F.shiftrightunsigned(F.xxhash64(F.lit("lottery"), *columns), 2) + 1
    )


def broadcast_if_small(
    df: DataFrame,
    entries_per_row: Column | None = None,
    limit: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Checkpoint a join input and add a broadcast hint if it has at most ``limit`` entries.

    Each row counts as one entry by default. Larger inputs use a shuffle join, with the same result.
    """
    size = F.count("*") if entries_per_row is None else F.sum(entries_per_row)
    checkpointed, metrics = checkpoint_measuring(df, size=size)
    return (
        F.broadcast(checkpointed) if (metrics["size"] or 0) <= limit else checkpointed
    )
