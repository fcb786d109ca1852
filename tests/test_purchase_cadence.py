"""Tests that purchase cadence limits shuffling and that its regular and hot-key paths agree."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_matches_definition,
    to_multiset,
    make_shop,
    collect_simplified_rows,
    make_records,
    collect_shuffle_metrics,
)
from tillroll import Shop
from tillroll.operators import joins
from tillroll.reports.customers import purchase_cadence

ORDER_COUNT = 20_000


def collect_keyed_shuffles(spark, customer_id_expr: str) -> list[tuple[str, int]]:
    """Run the report on generated orders; return (partitioning, row count) per pre-sort shuffle."""
    orders_df = spark.range(ORDER_COUNT).selectExpr(
        "id AS order_id",
        f"{customer_id_expr} AS customer_id",
        "date_add(DATE '2024-01-01', int(id / 100)) AS order_date",
    )
    shop = Shop.from_frames(spark, {})
    orders_df = shop.orders.unionByName(orders_df, allowMissingColumns=True)
    shuffles = collect_shuffle_metrics(
        purchase_cadence(shop.replacing({"shop_orders": orders_df}))
    )
    return [
        (partitioning, count)
        for partitioning, count, _ in shuffles
        if partitioning.startswith("hash")
    ]


def test_unskewed_orders_are_shuffled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        sum(count for _, count in collect_keyed_shuffles(spark, "id % 4000"))
        == ORDER_COUNT
    )


@pytest.mark.parametrize("busy", ["7", "NULL"])
def test_hot_customer_orders_are_not_shuffled_to_one_partition(spark, busy):
    shuffles = collect_keyed_shuffles(spark, f"if(id % 10 = 0, id % 4000, {busy})")
    row_counts = [
        count
        for keys, count in shuffles
        if "customer_id" in keys and "order_" not in keys
    ]
    assert 0 < sum(row_counts) < ORDER_COUNT / 5


@pytest.mark.parametrize("busy_from", [1, 4, 10**9])
def test_gaps_are_independent_of_hot_key_threshold(
    spark, awkward_dir, monkeypatch, busy_from
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", busy_from)
    monkeypatch.setattr(joins, "_SAMPLED_PER_HOT_KEY", busy_from)
    gaps_df = purchase_cadence(Shop.from_parquet(spark, awkward_dir))
    assert_matches_definition(gaps_df, "purchase_cadence", awkward_dir)


# Each case adds one synthetic edge-case row to two valid orders.
@pytest.mark.parametrize(
    ("odd", "gaps"),
    [
        ((2, 1, "2024-01-11"), [(1, 2, 10), (1, 2, 10)]),
        ((2, 9, "2024-01-21"), [(1, 2, 10), (9, 2, 20)]),
        ((None, 1, "2024-01-11"), [(1, 2, 10), (1, None, 0)]),
        ((2, 1, None), [(1, 2, 10)]),
        ((3, None, "2024-01-21"), [(1, 2, 10)]),
    ],
    ids=["row twice", "id reused", "no id", "no date", "no customer"],
)
def test_handles_duplicates_and_nulls(spark, odd, gaps):
    orders = make_records(
        "order_id customer_id order_date",
        (1, 1, "2024-01-01"),
        (2, 1, "2024-01-11"),
        odd,
    )
    actual_df = purchase_cadence(make_shop(spark, shop_orders=orders))
    columns = ("customer_id_clean", "order_id", "days_since_previous_order")
    assert to_multiset(collect_simplified_rows(actual_df, *columns)) == to_multiset(
        gaps
    )
