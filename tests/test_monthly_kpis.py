"""Tests for monthly KPIs, which aggregate customers and revenue separately, then merge by month."""

from __future__ import annotations

import re

import pytest

from tests.support import make_shop, collect_simplified_rows, make_records
from tillroll.plans.queries import monthly_kpi_report
from tillroll.reports.kpis import monthly_kpis


def test_customer_ids_are_shuffled_once_with_only_month_column(
    spark, sample_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monthly_kpi_report(spark, sample_dir).explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput \[(\d+)\]: (.*)", capsys.readouterr().out
    )
    assert [
        int(num_columns)
        for num_columns, columns in exchanges
        if "customer_id" in columns
    ] == [2]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_handles_duplicates_and_nulls(spark, settings, adaptive):
    settings({"spark.sql.adaptive.enabled": adaptive})
    # Synthetic orders with a duplicate row, a reused ID, and nulls in every column.
    orders = make_records(
        "order_id customer_id order_date order_total_gbp",
        (1, 1, "2024-01-05", 10),
        (1, 1, "2024-01-05", 10),
        (2, 1, "2024-01-20", 40),
        (2, 2, None, 5),
        (None, None, "2024-02-01", None),
    )
    payments = make_records(
        "payment_id order_id payment_status refund_amount_gbp",
        (1, 2, "Failed", None),
        (1, 2, None, 8),
        (2, None, "Paid", 1),
    )
    assert collect_simplified_rows(
        monthly_kpis(make_shop(spark, shop_orders=orders, payments=payments))
    ) == [
        (None, 1, 1, 20, -6, 5),
        ("2024-01", 3, 1, 180, 84, 30),
        ("2024-02", 1, 0, None, None, None),
    ]
    assert not collect_simplified_rows(
        monthly_kpis(make_shop(spark, payments=payments))
    )
