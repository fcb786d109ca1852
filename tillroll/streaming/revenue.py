"""Incrementally aggregate monthly revenue from the order change feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.dates import month_label, month_start
from tillroll.functions.numbers import flag, total
from tillroll.operators.rows import get_latest_per_key, key_range_filter, union_all
from tillroll.plans.order_upserts import VERSION_COLUMNS, initial_version
from tillroll.session import cached
from tillroll.sinks.keyed import KeyedTable
from tillroll.streaming.job import StreamJob

_COUNT_COLUMNS = ("orders", "cancelled_orders", "priced_orders")
_MEASURE_COLUMNS = (*_COUNT_COLUMNS, "gross_revenue_gbp")


def monthly_revenue(job: StreamJob) -> DataFrame:
    """Maintain monthly order counts and gross revenue, starting from the stored orders.

    The stored orders are aggregated once. Each micro-batch then retracts its orders' previous
    contributions and adds their new ones. A state table holds the latest contribution of every
    updated order and is also used to detect stale or duplicate versions.
    """
    baseline_df = _compute_order_contributions(
        job.stored("shop_orders").withColumns(initial_version())
    )
    revenue_table = KeyedTable(job.output / "monthly_revenue", ["month"])
    state_table = KeyedTable(job.output / "changed_orders", ["order_id"])
    if not revenue_table.exists():
        revenue_table.replace(_sum_by_month([baseline_df]))

    def apply_updates(batch_df: DataFrame, batch_id: int) -> None:
        # `state_table` is written last, so a replayed batch is compared with the same prior state.
        if state_table.has_batch(batch_id):
            return
        key_filter = key_range_filter(batch_df, "order_id")
        existing_df = baseline_df.filter(key_filter)
        if state_table.exists():
            existing_df = existing_df.unionByName(state_table.read(key_filter))
        with cached(_get_new_versions(batch_df, existing_df)) as new_versions_df:
            if new_versions_df.isEmpty():
                return
            if not revenue_table.has_batch(batch_id):
                retractions_df = new_versions_df.select(
                    "before.month",
                    *(
                        (-F.col(f"before.{name}")).alias(name)
                        for name in _MEASURE_COLUMNS
                    ),
                )
                revenue_table.replace(
                    _sum_by_month(
                        [revenue_table.read(), new_versions_df, retractions_df]
                    ),
                    batch_id,
                )
            state_table.upsert(new_versions_df.drop("before"), batch_id)

    updates_df = job.stream("order_updates").filter(F.isnotnull("order_id"))
    job.for_each_batch(_compute_order_contributions(updates_df), apply_updates)
    return revenue_table.read().select(
        month_label("month").alias("order_month"),
        "orders",
        "cancelled_orders",
        "gross_revenue_gbp",
    )


def _compute_order_contributions(orders_df: DataFrame) -> DataFrame:
    """Compute each order version's contribution to the monthly totals."""
    return orders_df.select(
        "order_id",
        *VERSION_COLUMNS,
        month_start("order_date").alias("month"),
        F.lit(1).alias("orders"),
        flag(rules.order_cancelled()).alias("cancelled_orders"),
        flag(F.isnotnull("order_total_gbp")).alias("priced_orders"),
        F.col("order_total_gbp").alias("gross_revenue_gbp"),
    )


def _get_new_versions(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each order's latest version in the batch, dropping stale and duplicate versions.

    The ``before`` struct holds the order's previous contribution, or null for a new order.
    """
    incoming_df = get_latest_per_key(batch_df, ["order_id"], VERSION_COLUMNS)
    previous_df = get_latest_per_key(
        existing_df.join(incoming_df, "order_id", "left_semi"),
        ["order_id"],
        VERSION_COLUMNS,
    )
    is_newer = F.struct(*VERSION_COLUMNS) > F.struct(
        *(f"before.{name}" for name in VERSION_COLUMNS)
    )
    before_image_df = previous_df.select("order_id", F.struct("*").alias("before"))
    return incoming_df.join(before_image_df, "order_id", "left").filter(is_newer)


def _sum_by_month(dfs: Iterable[DataFrame]) -> DataFrame:
    """Sum the measures for each month that has orders. Revenue is null if no order has a total."""
    revenue = F.when(F.sum("priced_orders") > 0, total("gross_revenue_gbp"))
    return (
        union_all(df.select("month", *_MEASURE_COLUMNS) for df in dfs)
        .groupBy("month")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            revenue.alias("gross_revenue_gbp"),
        )
        .filter(F.col("orders") > 0)
    )
