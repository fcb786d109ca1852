"""Build and write the 24 standard reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.order_totals import monthly_weights, weighted_orders
from tillroll.quality.profile import count_rows
from tillroll.reports import (
    anomalies,
    cohorts,
    customers,
    fulfilment,
    kpis,
    products,
    rfm,
    sales,
)
from tillroll.session import run_concurrently
from tillroll.sinks.runs import Run
from tillroll.sources.shop import Shop

REPORTS = {
    "top_orders": sales.top_orders,
    "orders_by_status": sales.orders_by_status,
    "revenue_by_month": sales.revenue_by_month,
    "aov_by_region": sales.aov_by_region,
    "category_performance": products.category_performance,
    "top_customers": customers.top_customers,
    "above_average_orders": sales.above_average_orders,
    "return_rate_by_category": products.return_rate_by_category,
    "mom_growth": sales.mom_growth,
    "repeat_rate_by_channel": customers.repeat_rate_by_channel,
    "rfm_segments": rfm.rfm_segments,
    "purchase_cadence": customers.purchase_cadence,
    "top_products_by_share": products.top_products_by_share,
    "cohort_retention": cohorts.cohort_retention,
    "shipping_kpis": fulfilment.shipping_kpis,
    "rating_by_ship_lag": fulfilment.rating_by_ship_lag,
    "return_reasons": products.return_reasons,
    "channel_efficiency": sales.channel_efficiency,
    "executive_kpis": kpis.executive_kpis,
    "orders_above_percentile": anomalies.orders_above_percentile,
    "top_tile_orders": anomalies.top_tile_orders,
    "manual_review_orders": anomalies.manual_review_orders,
    "duplicate_orders": anomalies.duplicate_orders,
    "monthly_kpi_report": kpis.monthly_kpis,
}

# Intermediate datasets shared by several reports. The second group depends on the first.
SHARED_DATASETS = (
    (weighted_orders, sales.order_figures, products.product_sales),
    (monthly_weights, rfm.customer_totals, anomalies.high_value_orders),
)

# Reports only compute sums over these datasets, so they can be pre-aggregated by these keys.
PRE_AGGREGATION_KEYS = {
    sales.order_figures: ("order_status", "ship_region", "order_month"),
    monthly_weights: ("order_month", "channel_id"),
}


def _stage(shop: Shop, run: Run, build: Callable[[Shop], DataFrame]) -> DataFrame:
    """Materialise a shared dataset under the run's ``staging/`` directory and return it."""

    def compute() -> DataFrame:
        df = build(shop)
        if keys := PRE_AGGREGATION_KEYS.get(build):
            sum_exprs = (
                F.sum(name).alias(name) for name in df.columns if name not in keys
            )
            return df.groupBy(*keys).agg(*sum_exprs)
        return df

    return run.save(f"staging/{build.__name__}", compute)


def write_reports(shop: Shop, run: Run) -> DataFrame:
    """Write the run's missing reports under ``reports/`` and return a report index with row counts.

    All tables are opened up front so that every report reads the same files. Shared datasets are
    computed once and reused across reports and when a run is resumed.
    """
    shop.tables()
    for builders in SHARED_DATASETS:
        for build, staged in run_concurrently(
            shop.spark, partial(_stage, shop, run), builders
        ).items():
            shop = shop.with_derived(build, staged)
    report_dfs = run_concurrently(
        shop.spark,
        lambda name: run.save(f"reports/{name}", lambda: REPORTS[name](shop)),
        REPORTS,
    )
    report_number = F.array_position(F.lit(list(REPORTS)), F.col("report_name")).cast(
        "int"
    )
    index = count_rows(report_dfs, "report_name").select(
        "report_name", report_number.alias("report_no"), "row_count"
    )
    return run.save("report_index", lambda: index.hint("rebalance")).orderBy(
        "report_no"
    )
