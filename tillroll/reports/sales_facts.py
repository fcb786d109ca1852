"""Sales fact table with exact allocation of order revenue to order lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.cleaning.order_totals import get_orders_with_net_revenue
from tillroll.functions.numbers import TOTAL_TYPE, flag
from tillroll.operators.joins import find_hot_keys, join_lookup
from tillroll.operators.ordering import SkewAwareWindow
from tillroll.operators.rows import spread
from tillroll.session import checkpoint
from tillroll.sources.shop import Shop

_AMOUNT_COLUMNS = ("gross_revenue_gbp", "net_revenue_gbp")
_ORDER_COLUMNS = ("order_date", "customer_id", "channel_id")
_PENCE_TYPE = "decimal(18,0)"


def sales_facts(shop: Shop) -> DataFrame:
    """Return allocated revenue with one row per order line, or per order if it has no lines.

    Gross and net revenue are allocated in proportion to an order's positive line totals, or equally
    if it has none. Rounding uses the largest remainder method: shares are truncated to whole pence
    and the remaining pence go to the lines with the largest remainders, with ties broken by lowest
    ID. Any breakdown of the facts therefore reconciles with the headline KPIs.
    """
    orders = get_orders_with_net_revenue(shop).withColumnRenamed(
        "order_total_gbp", "gross_revenue_gbp"
    )
    orders = orders.select("order_id", *_ORDER_COLUMNS, *_AMOUNT_COLUMNS)
    lines = shop.items.drop("unit_price_gbp", "discount_gbp")
    hot_keys = find_hot_keys(lines, "order_id")
    is_hot_key = F.col("order_id").isin(hot_keys)

    # Repartition by row count: Spark sizes partitions by compressed bytes, but the windows buffer
    # several wide copies of each line.
    row_count = max(lines.count(), shop.orders.count())
    non_skewed_orders, non_skewed_lines = (
        spread(df.filter(~is_hot_key), "order_id", row_count=row_count)
        for df in (orders, lines)
    )
    facts = _allocate_revenue(
        non_skewed_orders.join(non_skewed_lines, "order_id", "left")
    )
    if hot_keys:
        facts = facts.unionByName(
            _allocate_revenue_skewed(orders.join(lines.filter(is_hot_key), "order_id"))
        )
    margin = F.col("net_revenue_gbp") - F.col("cost_gbp") * F.col("quantity")
    return facts.join(shop.products, "product_id", "left").select(
        "order_id",
        "order_item_id",
        *_ORDER_COLUMNS,
        "product_id",
        "category_id",
        *(F.col(amount_col).cast(TOTAL_TYPE) for amount_col in _AMOUNT_COLUMNS),
        margin.cast(TOTAL_TYPE).alias("margin_gbp"),
    )


def _allocate_revenue(lines: DataFrame) -> DataFrame:
    """Allocate revenue using windows that process each order within a single task.

    The windows reuse the join's partitioning, so they need no additional shuffle.
    """
    order_window = Window.partitionBy("order_id")
    df = lines.withColumns(
        {name: agg.over(order_window) for name, agg in _weight_aggregates().items()}
    )
    df = df.withColumns(_cuts())
    df = df.withColumns(
        {name: agg.over(order_window) for name, agg in _sum_base_allocations().items()}
    )
    for amount_col in _AMOUNT_COLUMNS:
        remainder_window = order_window.orderBy(f"{amount_col}_cut", "order_item_id")
        df = df.withColumn(f"{amount_col}_rank", F.row_number().over(remainder_window))
    return df.withColumns(_allocated_amounts()).select(*lines.columns)


def _allocate_revenue_skewed(lines: DataFrame) -> DataFrame:
    """Allocate revenue for hot-key orders using grouped aggregates and skew-aware windows."""

    def with_order_totals(
        input_df: DataFrame, aggregates: dict[str, Column]
    ) -> DataFrame:
        order_totals = input_df.groupBy("order_id").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return checkpoint(join_lookup(input_df, order_totals, ["order_id"]))

    df = remainders = with_order_totals(
        with_order_totals(lines, _weight_aggregates()).withColumns(_cuts()),
        _sum_base_allocations(),
    )
    for amount_col in _AMOUNT_COLUMNS:
        window = SkewAwareWindow(
            remainders, [f"{amount_col}_cut", "order_item_id"], ["order_id"]
        )
        rank_increment = {f"{amount_col}_rank": F.lit(1)}
        df = window.running_totals(
            df, subtotals=remainders.withColumns(rank_increment), **rank_increment
        )
    return df.withColumns(_allocated_amounts()).select(*lines.columns)


def _line_pence() -> Column:
    return (F.greatest("line_total_gbp", F.lit(0)) * 100).cast("bigint")


def _weight_aggregates() -> dict[str, Column]:
    """Return aggregates for an order's total weight: ``pence``, with ``lines`` as the fallback."""
    return {"pence": F.sum(_line_pence()), "lines": F.count("*")}


def _total_weight() -> Column:
    return F.when(F.col("pence") > 0, F.col("pence")).otherwise(F.col("lines"))


def _allocation_numerator(amount_col: str) -> Column:
    """Return the absolute order amount in pence multiplied by the line's weight."""
    weight = F.when(F.col("pence") > 0, _line_pence()).otherwise(1)
    return (F.abs(amount_col) * 100).cast(_PENCE_TYPE) * weight.cast(_PENCE_TYPE)


def _cuts() -> dict[str, Column]:
    """Return the remainders from truncating to whole pence, negated so the largest sort first."""
    return {
        f"{c}_cut": -(_allocation_numerator(c) % _total_weight()).cast("bigint")
        for c in _AMOUNT_COLUMNS
    }


def _sum_base_allocations() -> dict[str, Column]:
    return {
        f"{c}_cuts": F.sum(F.col(f"{c}_cut").cast("decimal(19,0)"))
        for c in _AMOUNT_COLUMNS
    }


def _allocated_amounts() -> dict[str, Column]:
    def allocate(amount_col: str) -> Column:
        base_pence = (
            (_allocation_numerator(amount_col) + F.col(f"{amount_col}_cut"))
            / _total_weight()
        ).cast("bigint")
        remaining_pence = -F.col(f"{amount_col}_cuts") / _total_weight()
        allocated_pence = base_pence + flag(
            F.col(f"{amount_col}_rank") <= remaining_pence
        )
        return F.when(F.col(amount_col) < 0, -allocated_pence).otherwise(
            allocated_pence
        ) * Decimal("0.01")

    return {amount_col: allocate(amount_col) for amount_col in _AMOUNT_COLUMNS}
