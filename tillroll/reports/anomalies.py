"""Anomaly reports for high-value, duplicate and inconsistent orders."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.order_totals import (
    aggregate_payments_by_order,
    aggregate_shipments_by_order,
)
from tillroll.cleaning.orders import QUALITY_FLAGS, order_quality_flags
from tillroll.functions import rules
from tillroll.functions.numbers import flag, coalesce_zero
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import is_at_or_after, keys_at, ntile_start_positions
from tillroll.reports.sales import (
    ORDER_SUMMARY_COLUMNS,
    sort_by_total_desc,
    order_figures,
)
from tillroll.sources.shop import Shop

PERCENTILE = 0.99
NUM_TILES = 100
_VALUE_SORT_KEYS = ("order_total_gbp", "order_id")


def _any_flag_set(flags: Iterable[str]) -> Column:
    return reduce(operator.or_, (F.col(name) == 1 for name in flags))


def _sort_findings(findings: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the small result of a large join or aggregation.

    A global sort reads its input twice, first to sample it. With a rebalance in between, only the
    findings are re-read and the upstream stage runs once.
    """
    return findings.hint("rebalance").orderBy(*order_by)


def _compute_value_thresholds(
    shop: Shop, p: float, tiles: int = NUM_TILES
) -> tuple[tuple | None, tuple | None]:
    """Return the (total, ID) lower bounds of percentile ``p`` and the top tile; ``None`` if empty.

    One search finds both. No total lies between the interpolated percentile and the next higher
    total, so the latter is an equivalent threshold. Its position is computed with ``Fraction`` to
    avoid floating-point error (0.07 x 100 must be exactly 7).
    """
    if not 0 <= p <= 1:
        raise ValueError(f"The percentile must lie from 0 to 1, not {p}")
    order_stats = shop.derived(order_figures)
    order_count, priced_count = order_stats.agg(
        coalesce_zero(F.sum("orders")), coalesce_zero(F.sum("priced"))
    ).first()
    # Null totals sort first. Positions are 1-based, so 0 means there is no threshold.
    percentile_pos = (
        order_count
        - priced_count
        + math.ceil(Fraction(str(p)) * (priced_count - 1))
        + 1
        if priced_count
        else 0
    )
    tile_pos = max(ntile_start_positions(order_count, tiles)[tiles - 1 :], default=0)
    positions = sorted({percentile_pos, tile_pos} - {0})
    keys_by_pos = dict(
        zip(
            positions,
            keys_at(shop.orders, _VALUE_SORT_KEYS, lambda _: positions, order_count),
        )
    )
    return keys_by_pos.get(percentile_pos), keys_by_pos.get(tile_pos)


def _reaches_percentile(limit: tuple | None) -> Column:
    """Check whether an order's total is at or above the percentile threshold."""
    return F.col("order_total_gbp") >= limit[0] if limit else F.lit(False)


def high_value_orders(
    shop: Shop, p: float = PERCENTILE, tiles: int = NUM_TILES
) -> DataFrame:
    """Return orders that are ``above_percentile`` or ``in_top_tile``, with a flag for each."""
    percentile_threshold, tile_threshold = _compute_value_thresholds(shop, p, tiles)
    in_top_tile = (
        is_at_or_after(list(map(F.col, _VALUE_SORT_KEYS)), tile_threshold)
        if tile_threshold
        else F.lit(False)
    )
    return shop.orders.select(
        *ORDER_SUMMARY_COLUMNS,
        _reaches_percentile(percentile_threshold).alias("above_percentile"),
        in_top_tile.alias("in_top_tile"),
    ).filter(F.col("above_percentile") | F.col("in_top_tile"))


def orders_above_percentile(shop: Shop, p: float = PERCENTILE) -> DataFrame:
    """Return orders at or above the exact ``p`` percentile of order value, including ties."""
    high_value = (
        shop.derived(high_value_orders)
        if p == PERCENTILE
        else high_value_orders(shop, p=p)
    )
    return sort_by_total_desc(
        high_value.filter("above_percentile").select(*ORDER_SUMMARY_COLUMNS)
    )


def top_tile_orders(shop: Shop, tiles: int = NUM_TILES) -> DataFrame:
    """Return orders in the top ``ntile`` bucket by value; empty if there are too few orders."""
    high_value = (
        shop.derived(high_value_orders)
        if tiles == NUM_TILES
        else high_value_orders(shop, tiles=tiles)
    )
    return sort_by_total_desc(
        high_value.filter("in_top_tile").select(
            *ORDER_SUMMARY_COLUMNS, F.lit(tiles).alias("percentile_bucket")
        )
    )


def manual_review_orders(shop: Shop) -> DataFrame:
    """Return (order, payment, shipment) rows with any quality flag set, oldest first."""
    flagged = order_quality_flags(shop).filter(_any_flag_set(QUALITY_FLAGS))
    return _sort_findings(
        flagged, "order_date", "order_id", "payment_id", "shipment_id"
    )


def find_duplicate_groups(orders: DataFrame) -> DataFrame:
    """Find groups of orders with the same customer, date and total in a batch or stream."""
    return (
        orders.groupBy(*rules.DUPLICATE_ORDER_KEY)
        .agg(
            F.count("*").alias("duplicate_count"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
        )
        .filter(F.col("duplicate_count") > 1)
    )


def duplicate_orders(shop: Shop) -> DataFrame:
    """Return (customer, date, total) keys shared by multiple orders, most frequent first."""
    groups = find_duplicate_groups(shop.orders).select(
        *rules.DUPLICATE_ORDER_KEY, "duplicate_count"
    )
    return _sort_findings(
        groups,
        F.desc("duplicate_count"),
        "order_date",
        "customer_id",
        "order_total_gbp",
    )


def review_queue(shop: Shop, p: float = PERCENTILE) -> DataFrame:
    """Return one row per order flagged as high-value, a likely duplicate or inconsistent."""
    percentile_threshold, _ = _compute_value_thresholds(shop, p)
    flag_conditions = {
        "high_value_flag": _reaches_percentile(percentile_threshold),
        "duplicate_flag": F.isnotnull("duplicate_count"),
        "refund_mismatch_flag": F.col("any_over_refunded"),
        "negative_ship_lag_flag": rules.shipped_before_order("first_shipped_date"),
        "delivery_sequence_flag": F.col("any_delivered_before_shipped"),
        "cancelled_but_paid_flag": rules.order_cancelled() & F.col("any_settled"),
    }
    return (
        join_lookup(
            shop.orders,
            find_duplicate_groups(shop.orders),
            rules.DUPLICATE_ORDER_KEY,
            "left",
        )
        .join(aggregate_payments_by_order(shop), "order_id", "left")
        .join(aggregate_shipments_by_order(shop), "order_id", "left")
        .select(
            *ORDER_SUMMARY_COLUMNS,
            *(
                flag(condition).alias(name)
                for name, condition in flag_conditions.items()
            ),
        )
        .filter(_any_flag_set(flag_conditions))
    )
