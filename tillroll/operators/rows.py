"""Operators to union, repartition, filter, aggregate, deduplicate and explode rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.session import get_shuffle_partitions

ROWS_PER_TASK = 150_000
NUMBERS_PER_BLOCK = 10_000
MAX_KEY_CELLS = 10_000
MAX_KEY_RANGES = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def spread(rows: DataFrame, *columns: str, row_count: int = 0) -> DataFrame:
    """Repartition rows across all tasks before a step with a high per-row cost.

    An explicit partition count stops Spark from coalescing small partitions. For steps that hold
    rows in memory, pass ``row_count`` to get one partition per ``ROWS_PER_TASK`` rows when that
    exceeds the session's shuffle partition count.
    """
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), row_count // ROWS_PER_TASK
    )
    return rows.repartition(num_partitions, *columns)


def with_column_no_inline(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing Spark from inlining it into downstream filters."""
    return rows.withColumn(name, F.explode(F.array(value)))


def key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate from a few ranges that cover the integer keys in ``rows``.

    Files are roughly ordered by id, so applying this filter before a join enables data skipping
    in the table scan. ``rows`` is evaluated eagerly: its keys are grouped into progressively
    coarser buckets until few enough remain, and the widest gaps between buckets are excluded.
    """
    keys = rows.select(key).dropna()
    for bits in range(6, 64, 6):
        bucket_bounds = keys.groupBy(F.shiftright(key, bits)).agg(
            F.min(key), F.max(key)
        )
        buckets = sorted(bucket[1:] for bucket in bucket_bounds.take(MAX_KEY_CELLS + 1))
        if len(buckets) <= MAX_KEY_CELLS:
            break
    if not buckets:
        return F.lit(False)
    gaps = [(lower[1], upper[0]) for lower, upper in pairwise(buckets)]
    widest_gaps = sorted(
        nlargest(MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        buckets[0][0],
        *chain.from_iterable(g for g in widest_gaps if g[1] > g[0] + 1),
        buckets[-1][1],
    ]
    ranges = (
        f"{key} >= {low} AND {key} <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(ranges))


def sum_by_label(rows: DataFrame, label: str, **measures: Column) -> DataFrame:
    """Aggregate additive measures by label, ignoring case and accents.

    Each group uses its lexicographically smallest label. Rows are pre-aggregated by raw label, so
    each distinct value is normalised only once.
    """
    subtotals = rows.groupBy(label).agg(
        *(m.alias(name) for name, m in measures.items())
    )
    return (
        subtotals.groupBy(fold(label).alias("_folded"))
        .agg(F.min(label).alias(label), *(F.sum(name).alias(name) for name in measures))
        .drop("_folded")
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key, treating null as lowest.

    Uses an aggregate so that every task reduces a hot key to one row before the shuffle.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(*rows.columns)


def explode_sequence(rows: DataFrame, limit: str) -> DataFrame:
    """Explode each row into one row per integer from 1 to ``limit``, overwriting that column.

    Long sequences are split into blocks that are expanded in parallel.
    """
    block_ends = F.sequence(limit, F.lit(1), F.lit(-NUMBERS_PER_BLOCK))
    blocks = rows.filter(F.col(limit) > 0).withColumn(limit, F.explode(block_ends))
    block = F.sequence(
        F.greatest(F.col(limit) - NUMBERS_PER_BLOCK + 1, F.lit(1)), limit
    )
    return spread(blocks, *rows.columns).withColumn(limit, F.explode(block))
