"""Estimated distinct counts, percentiles and best sellers. Only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start
from tillroll.operators.rows import union_all
from tillroll.schema import SHOP_TABLES, Table, stored_type
from tillroll.sources.shop import Shop

# 2 ** 14 registers take at most 16 KiB and give a standard error of 0.8%.
HLL_PRECISION = 14


def customer_sketches(shop: Shop) -> DataFrame:
    """Per month and channel, the orders with a customer and a mergeable sketch of the customers."""
    return (
        shop.orders.filter(F.isnotnull("customer_id"))
        .groupBy(month_start("order_date").alias("order_month"), "channel_id")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("customer_sketch"),
        )
        .withColumn("order_month", month_label("order_month"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimated customers for every cell and subtotal, from :func:`customer_sketches` alone.

    ``total_level`` adds 2 where months are summed over and 1 where channels are.
    """
    return (
        sketches.cube("order_month", "channel_id")
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias(
                "approx_customers"
            ),
        )
        .select(
            "total_level", "order_month", "channel_id", "orders", "approx_customers"
        )
    )


def order_value_percentiles(
    shop: Shop, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 5_000
) -> DataFrame:
    """Percentiles of order value per month and overall, off by at most 1 / ``accuracy`` in rank."""
    period = F.when(F.grouping("month") == 1, "all").otherwise(
        F.coalesce(month_label("month"), F.lit("undated"))
    )
    estimates = F.percentile_approx(
        "order_total_gbp", [p / 100 for p in percentiles], accuracy
    )
    return (
        shop.orders.filter(F.isnotnull("order_total_gbp"))
        .withColumn("month", month_start("order_date"))
        .rollup("month")
        .agg(
            period.alias("period"),
            F.count("*").alias("orders"),
            estimates.alias("estimates"),
        )
        .select("*", F.posexplode("estimates").alias("place", "approx_total_gbp"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "place"))
        .select("period", "percentile", "orders", "approx_total_gbp")
    )


def best_sellers(
    shop: Shop, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """The products on at least ``min_share`` of all order lines, from a fixed number of counters.

    Counts are off by less than ``max_error`` of all lines, and products that fall short by less
    than that may be listed too.
    """
    # A sketch with c counters errs by at most 3.5 / c of the lines; this allows it half the error.
    counters = math.ceil(3.5 / (max_error / 2))
    listed_from = min_share - max_error / 2
    most_listed = min(counters, math.ceil(1 / (min_share - max_error)))
    top = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(most_listed), F.lit(counters)
    )
    return (
        shop.items.filter(F.isnotnull("product_id"))
        .agg(top.alias("top"), F.count("*").alias("total_lines"))
        .select(F.inline("top").alias("product_id", "approx_lines"), "total_lines")
        .filter(F.col("approx_lines") >= F.col("total_lines") * listed_from)
    )


def column_profile(shop: Shop) -> DataFrame:
    """Exact nulls and blanks and estimated distinct values of every column, one scan per table."""

    def measures(column: str, kind: str) -> str:
        blanks = (
            f"count_if(trim({column}) = '')" if stored_type(kind) == "string" else "0L"
        )
        # The sketch takes few types and skips empty strings, so it is given hashes.
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"""struct(
            '{column}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            {blanks} AS blank_count,
            hll_sketch_estimate(hll_sketch_agg({hashed}, {HLL_PRECISION})) AS approx_distinct
        )"""

    def profile(table: Table) -> DataFrame:
        columns = ", ".join(measures(*column) for column in table.columns.items())
        summary = shop.table(table.name).selectExpr(f"array({columns}) AS columns")
        return summary.select(
            F.lit(table.name).alias("table_name"), F.inline("columns")
        )

    return union_all(map(profile, SHOP_TABLES.values()))
