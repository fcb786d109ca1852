"""Batch job entry points that read from a data directory and write to an output directory.

If ``output_dir`` is omitted, a job writes to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession

from tillroll.cleaning.customers import account_mapping
from tillroll.plans.audit import write_audit
from tillroll.plans.deduplication import write_deduplicated
from tillroll.plans.kpi_refresh import open_kpi_table, refresh_months
from tillroll.plans.load import get_line_outcomes, load_tables, read_csv_table
from tillroll.plans.order_upserts import MergedOrders
from tillroll.plans.report_pack import write_reports
from tillroll.plans.views import (
    compute_control_totals,
    get_label_groups,
    publish_view,
    register_views,
)
from tillroll.quality import integrity
from tillroll.reports import anomalies, customers, orders
from tillroll.reports.sales_facts import sales_facts
from tillroll.schema import SHOP_TABLES
from tillroll.session import run_concurrently, resolve_output_dir
from tillroll.sinks.folders import Folder
from tillroll.sinks.runs import Run, publish
from tillroll.sources.csv_files import resolve_export_path, read_export
from tillroll.sources.shop import Shop, read_table, table_path


def _shop_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in SHOP_TABLES]


def read_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read reviews from the CSV export as typed rows, quarantining unparseable lines."""
    return read_csv_table(read_export(spark, data_dir), "reviews", output_dir)


def load_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export into typed tables, quarantining rejects; return each line's outcome."""
    with Run.start(spark, output_dir, [resolve_export_path(spark, data_dir)]) as run:
        load_tables(lambda: read_export(spark, data_dir), run)
    return get_line_outcomes(run).select(
        "line_id", "target_table", "key_value", "outcome"
    )


def raw_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw tables, write the findings and return the summary."""
    with Run.start(spark, output_dir, _shop_paths(data_dir)) as run:
        return write_audit(Shop.from_parquet(spark, data_dir), run)


def publish_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and views for SQL and return each view's control totals."""
    register_views(Shop.from_parquet(spark, data_dir))
    return compute_control_totals(spark)


def monthly_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the monthly KPI view and return its rows ordered by month."""
    view = publish_view(Shop.from_parquet(spark, data_dir), "vw_monthly_kpis")
    return view.orderBy("order_month")


def report_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 24 standard reports, resuming any interrupted run, and return the report index."""
    with Run.start(spark, output_dir, _shop_paths(data_dir)) as run:
        return write_reports(Shop.from_parquet(spark, data_dir), run)


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and audit the CSV export, register views, write all reports and return monthly KPIs."""
    with Run.start(spark, output_dir, [resolve_export_path(spark, data_dir)]) as run:
        shop = load_tables(lambda: read_export(spark, data_dir), run)
        stages = (
            lambda: write_audit(shop, run),
            lambda: register_views(shop),
            lambda: write_reports(shop, run),
        )
        run_concurrently(spark, operator.call, stages)
    return run.read("reports/monthly_kpi_report").orderBy("order_month")


def anomaly_review_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a single review queue of high-value, duplicate and inconsistent orders."""
    queue = anomalies.review_queue(Shop.from_parquet(spark, data_dir))
    return publish(queue, output_dir, "review_queue")


def order_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per order, aggregating its line items, payments, shipments and returns."""
    ledger = orders.order_ledger(Shop.from_parquet(spark, data_dir))
    return publish(ledger, output_dir, "order_ledger")


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the status intervals of each order in the change feed."""
    history = orders.status_history(read_table(spark, data_dir, "order_updates"))
    return publish(history, output_dir, "status_history")


def merged_customer_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the email-based account mapping and return orders and revenue per merged customer."""
    shop = Shop.from_parquet(spark, data_dir)
    mapping = publish(account_mapping(shop), output_dir, "account_mapping")
    return customers.merged_customer_value(shop, mapping)


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the batch of order updates in ``data_dir`` into the current orders table."""
    folder = Folder(spark, resolve_output_dir(spark, output_dir))
    merged = MergedOrders(folder, read_table(spark, data_dir, "shop_orders"))
    merged.merge(read_table(spark, data_dir, "order_updates"))
    return merged.read()


def monthly_kpi_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored KPI table for the months affected by the order change feed."""
    shop = Shop.from_parquet(spark, data_dir)
    table = open_kpi_table(Folder(spark, resolve_output_dir(spark, output_dir)), shop)
    refresh_months(table, shop, read_table(spark, data_dir, "order_updates"))
    return table.read().orderBy("order_month")


def stored_table_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate stored keys and string lengths, write the violations and return check results."""
    shop = Shop.from_parquet(spark, data_dir)
    with Run.start(spark, output_dir, _shop_paths(data_dir)) as run:
        key_violations = run.save(
            "key_violations", lambda: integrity.stored_key_violations(shop)
        )
        run.save("overlong_values", lambda: integrity.overlong_values(shop))
        return run.save(
            "verdicts", lambda: integrity.validate_constraints(shop, key_violations)
        )


def sql_label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and the ``fold`` SQL function; return labels grouped by folded value."""
    return get_label_groups(Shop.from_parquet(spark, data_dir))


def sales_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order lines with gross and net revenue allocations that reconcile to the penny."""
    return publish(
        sales_facts(Shop.from_parquet(spark, data_dir)), output_dir, "sales_facts"
    )


def deduplicate_shop_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ten tables with accounts and orders deduplicated, and return the change log."""
    with Run.start(spark, output_dir, _shop_paths(data_dir)) as run:
        return write_deduplicated(Shop.from_parquet(spark, data_dir), run)
