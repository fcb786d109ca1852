"""Incremental refresh of the monthly KPI table, recomputing only the affected months."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start
from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import key_range_filter
from tillroll.plans.order_upserts import get_latest_versions
from tillroll.reports.kpis import monthly_kpis
from tillroll.schema import ORDERS
from tillroll.session import checkpoint
from tillroll.sinks.folders import Folder
from tillroll.sinks.keyed import DELETED_COLUMN, KeyedTable
from tillroll.sources.shop import Shop


def open_kpi_table(folder: Folder, shop: Shop) -> KeyedTable:
    """Open the monthly KPI table in ``folder``, building it from the stored orders if missing."""
    table = KeyedTable(folder / "monthly_kpis", ["order_month"])
    if not table.exists():
        table.replace(monthly_kpis(shop).withColumn("refreshed", F.lit(False)))
    return table


def refresh_months(table: KeyedTable, shop: Shop, updates: DataFrame) -> None:
    """Upsert or delete the KPI rows for months affected by the order change feed.

    ``updates`` must be the full feed since the stored orders snapshot. It affects the month of each
    order's latest version and the month of the stored order it supersedes. Months refreshed from an
    earlier, shorter feed are also recomputed, since an order may have moved to another month.
    """
    latest_versions = checkpoint(get_latest_versions(updates).select(*ORDERS.columns))
    superseded_orders = shop.orders.join(latest_versions, "order_id", "left_semi")
    affected_months = latest_versions.unionByName(superseded_orders).select(
        month_start("order_date").alias("month"), F.lit(True).alias("refreshed")
    )
    previously_refreshed = (
        table.read()
        .filter("refreshed")
        .select(
            F.to_date("order_month").alias("month"), F.lit(False).alias("refreshed")
        )
    )
    combined_months = affected_months.unionByName(previously_refreshed)
    months = checkpoint(
        combined_months.groupBy("month").agg(F.max("refreshed").alias("refreshed"))
    )
    month_starts = [row.month for row in months.collect()]
    if not month_starts:
        return

    current_orders = shop.orders.join(
        latest_versions, "order_id", "left_anti"
    ).unionByName(latest_versions)
    kpis = monthly_kpis(
        _filter_shop_to_orders(shop, current_orders.filter(_is_in_months(month_starts)))
    )
    month_labels = months.select(month_label("month").alias("order_month"), "refreshed")
    changes = join_lookup(month_labels, kpis, ["order_month"], "left")
    table.upsert(changes.withColumn(DELETED_COLUMN, F.isnull("orders")))


def _filter_shop_to_orders(shop: Shop, orders: DataFrame) -> Shop:
    """Restrict the shop to ``orders``, filtering payments and shipments by order ID range."""
    in_range = key_range_filter(orders, "order_id")
    child_tables = {
        name: shop.table(name).filter(in_range) for name in ("payments", "shipments")
    }
    return shop.replacing({ORDERS.name: orders, **child_tables})


def _is_in_months(month_starts: Collection[date | None]) -> Column:
    """Build a predicate for orders in the given months. The lower bound enables file skipping."""
    order_date = F.col("order_date")
    non_null_starts = [start for start in month_starts if start is not None]
    predicate = (
        (order_date >= min(non_null_starts))
        & month_start(order_date).isin(non_null_starts)
        if non_null_starts
        else F.lit(False)
    )
    return predicate | order_date.isNull() if None in month_starts else predicate
