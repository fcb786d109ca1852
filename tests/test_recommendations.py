"""Tests for how recommendation scoring is partitioned across tasks."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import make_shop, collect_rows, collect_shuffle_metrics
from tillroll.models import recommendations


@pytest.fixture
def shop(spark):
    """Return a shop where 600 customers each bought one of 30 equally popular products."""
    order_date = date(2025, 1, 1)
    return make_shop(
        spark,
        products=[{"product_id": n, "category_id": 1} for n in range(30)],
        shop_orders=[
            {"order_id": n, "customer_id": n, "order_date": order_date}
            for n in range(600)
        ],
        order_items=[
            {"order_item_id": n, "order_id": n, "product_id": n % 30}
            for n in range(600)
        ],
    )


def test_candidates_per_partition_are_bounded(shop, monkeypatch):
    monkeypatch.setattr("tillroll.operators.rows.ROWS_PER_TASK", 200)
    rows_per_partition = [
        num_rows / num_partitions
        for keys, num_rows, num_partitions in collect_shuffle_metrics(
            recommendations.product_recommendations(shop)
        )
        if "customer_id" in keys and "product_id" in keys
    ]
    assert 0 < max(rows_per_partition) <= 600


def test_recommendations_include_products_beyond_top_rank_cutoff(shop, monkeypatch):
    monkeypatch.setattr(recommendations, "LEADING_PLACES", 4)
    expected = [
        (customer, rank, product)
        for customer in range(600)
        for rank, product in enumerate(
            [p for p in range(30) if p != customer % 30][:10], 1
        )
    ]
    assert (
        sorted(collect_rows(recommendations.product_recommendations(shop))) == expected
    )
