"""Register the tables and cleaned views as temporary views for ad-hoc SQL in the same session."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cleaning.catalogue import categories_clean, order_items_enriched
from tillroll.cleaning.customers import customers_dedup
from tillroll.cleaning.orders import (
    order_customer_sequence,
    order_quality_flags,
    orders_clean,
)
from tillroll.functions.numbers import TOTAL_TYPE, total
from tillroll.functions.text import fold_in_sql
from tillroll.operators.rows import union_all
from tillroll.reports.kpis import monthly_kpis
from tillroll.schema import SHOP_TABLES, TABLE_ALIASES
from tillroll.sources.shop import Shop

VIEWS = {
    "vw_categories_clean": categories_clean,
    "vw_customers_dedup": customers_dedup,
    "vw_order_quality_flags": order_quality_flags,
    "vw_orders_clean": orders_clean,
    "vw_order_items_enriched": order_items_enriched,
    "vw_order_customer_sequence": order_customer_sequence,
    "vw_monthly_kpis": monthly_kpis,
}

# Column summed for each view's control total. The three net revenue totals must match.
CONTROL_AMOUNTS = {
    "vw_order_quality_flags": "order_total_gbp",
    "vw_order_items_enriched": "line_total_gbp",
    "vw_orders_clean": "net_revenue_gbp",
    "vw_order_customer_sequence": "net_revenue_gbp",
    "vw_monthly_kpis": "net_revenue_gbp",
}

# Categorical columns used as grouping keys in the standard reports.
LABEL_COLUMNS = (
    ("shop_orders", "order_status"),
    ("shop_orders", "ship_region"),
    ("payments", "payment_status"),
    ("order_returns", "return_reason"),
    ("marketing_channels", "channel_name"),
)


def publish_view(shop: Shop, name: str) -> DataFrame:
    """Create or replace the named temporary view and return it from the session catalog."""
    shop.derived(VIEWS[name]).createOrReplaceTempView(name)
    return shop.spark.table(name)


def register_views(
    shop: Shop, short_names: bool = False, named_in: str | None = None
) -> list[str]:
    """Register the ten tables, seven views and ``fold`` function; return the table and view names.

    Temporary views store no data and cannot overwrite a persisted table. ``short_names`` also
    registers the aliases ``orders`` and ``returns``. Some views sample their tables when defined;
    pass a SQL statement as ``named_in`` to register only the tables and views it references.

    SQL string comparisons are exact. To ignore case and accents as the reports do, filter,
    group or join on ``fold(text)``, as in ``WHERE fold(payment_status) = fold('Failed')``.
    """
    shop.spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fold(text STRING) RETURNS STRING "
        f"RETURN {fold_in_sql('text')}"
    )
    names = [*SHOP_TABLES, *(TABLE_ALIASES if short_names else ()), *VIEWS]
    if named_in is not None:
        names = [name for name in names if re.search(rf"(?i)\b{name}\b", named_in)]
    for name in names:
        if name in VIEWS:
            publish_view(shop, name)
        else:
            shop.table(TABLE_ALIASES.get(name, name)).createOrReplaceTempView(name)
    return names


def get_label_groups(shop: Shop) -> DataFrame:
    """Group each of the ``LABEL_COLUMNS`` by ``fold`` in SQL, counting spellings and rows."""
    query = " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, min(label) AS label,
            count(label) AS spellings, sum(row_count) AS row_count
        FROM (SELECT {column} AS label, count(*) AS row_count FROM {table} GROUP BY {column}) AS s
        GROUP BY fold(s.label)"""
        for table, column in LABEL_COLUMNS
    )
    register_views(shop, named_in=" ".join(SHOP_TABLES))
    return shop.spark.sql(query)


def compute_control_totals(spark: SparkSession) -> DataFrame:
    """Return the row count and control total of each registered view."""

    def summarise_view(name: str) -> DataFrame:
        control_total = total(CONTROL_AMOUNTS.get(name, F.lit(None).cast(TOTAL_TYPE)))
        return spark.table(name).select(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            control_total.alias("control_total_gbp"),
        )

    return union_all(map(summarise_view, VIEWS))
