"""Tests for how revenue allocation is partitioned across tasks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import to_multiset, make_shop, collect_rows
from tillroll.reports.sales_facts import sales_facts


def test_order_items_per_partition_are_bounded(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.rows.ROWS_PER_TASK", 100)
    shop = make_shop(
        spark,
        shop_orders=[
            {"order_id": n, "order_total_gbp": Decimal("0.05")} for n in range(1_500)
        ],
        order_items=[{"order_item_id": n, "order_id": n // 2} for n in range(3_000)],
    )
    facts_df = sales_facts(shop).select(
        F.spark_partition_id(), "order_item_id", "net_revenue_gbp"
    )
    partition_ids, item_ids, revenues = zip(*collect_rows(facts_df))
    assert max(map(partition_ids.count, set(partition_ids))) <= 200
    expected = [(n, Decimal("0.02" if n % 2 else "0.03")) for n in range(3_000)]
    assert to_multiset(zip(item_ids, revenues)) == to_multiset(expected)
