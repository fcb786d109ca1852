"""Tests that the report pack computes shared results once without changing report output."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    make_shop,
    collect_simplified_rows,
    make_records,
    collect_rows,
    collect_shuffle_metrics,
    write_shop,
)
from tillroll import Shop
from tillroll.plans import queries
from tillroll.plans.report_pack import REPORTS
from tillroll.reports import anomalies
from tillroll.sinks.folders import Folder
from tillroll.sinks.runs import Run

# Synthetic orders with primary key violations: a duplicate row, a reused ID and a null ID.
EDGE_CASE_ORDERS = make_records(
    "order_id customer_id order_date order_status ship_region order_total_gbp",
    (1, 1, "2024-01-05", "Shipped", "North", 10),
    (1, 1, "2024-01-05", "Shipped", "North", 10),
    (2, 1, "2024-02-01", "shipped", "NORTH", 70),
    (2, None, None, None, None, None),
    (None, 2, "2024-02-03", None, "South", 30),
)
EDGE_CASE_PAYMENTS = make_records("payment_id order_id", (1, 2), (1, 2), (2, None))


@pytest.fixture(scope="module")
def pack(spark, tmp_path_factory):
    """Return a run on edge-case orders, source tables per output, and the `keys_at` call count."""
    base_dir = tmp_path_factory.mktemp("pack")
    data_dir = write_shop(
        base_dir / "data", shop_orders=EDGE_CASE_ORDERS, payments=EDGE_CASE_PAYMENTS
    )
    source_tables = {}
    original_write_table = Folder.write_table

    def spy_write_table(table: Folder, df, *args) -> None:
        source_tables[Path(table.path).name] = {
            Path(file).parent.stem for file in df.inputFiles()
        }
        original_write_table(table, df, *args)

    with (
        mock.patch.object(Folder, "write_table", spy_write_table),
        mock.patch.object(anomalies, "keys_at", wraps=anomalies.keys_at) as keys_at_spy,
    ):
        queries.report_pack(spark, data_dir, str(base_dir / "output"))
    return (
        Run.latest(spark, str(base_dir / "output")),
        source_tables,
        keys_at_spy.call_count,
    )


def test_reports_with_shared_results_do_not_rescan_large_tables(pack):
    _, source_tables, keys_at_calls = pack
    large_tables = {"shop_orders", "weighted_orders", "order_items"}
    assert {name for name in REPORTS if not source_tables[name] & large_tables} >= {
        "orders_by_status",
        "revenue_by_month",
        "aov_by_region",
        "mom_growth",
        "category_performance",
        "top_products_by_share",
        "top_customers",
        "repeat_rate_by_channel",
        "executive_kpis",
        "orders_above_percentile",
        "top_tile_orders",
    }
    assert keys_at_calls == 1


def test_rows_with_duplicate_or_null_ids_are_all_counted(pack):
    expected = {
        "orders_by_status": [("Shipped", 3), (None, 2)],
        "revenue_by_month": [(None, 1, None), ("2024-01", 2, 20), ("2024-02", 2, 100)],
        "aov_by_region": [("NORTH", 30), ("South", 30), (None, None)],
        "above_average_orders": [(2, 1, 70)],
        "mom_growth": [
            (None, None, None),
            ("2024-01", 20, None),
            ("2024-02", 310, 1450),
        ],
        "executive_kpis": [(5, 2, 330, 330, 47.14, 0.7273)],
        "orders_above_percentile": [(2, 1, "2024-02-01", 70)],
        "top_tile_orders": [],
        "duplicate_orders": [(1, "2024-01-05", 10, 2)],
    }
    assert {
        name: collect_simplified_rows(pack[0].read(f"reports/{name}"))
        for name in expected
    } == expected


def test_null_totals_are_included_in_ntiles_but_not_percentiles(spark):
    orders = make_records(
        "order_id order_total_gbp", (1, None), (2, None), (3, None), (4, 5)
    )
    shop, null_totals_shop = (
        make_shop(spark, shop_orders=rows) for rows in (orders, orders[:3])
    )
    assert collect_simplified_rows(
        anomalies.top_tile_orders(shop, tiles=2), "order_id"
    ) == [(4,), (3,)]
    assert collect_simplified_rows(
        anomalies.orders_above_percentile(shop, p=0), "order_id"
    ) == [(4,)]
    assert collect_simplified_rows(
        anomalies.top_tile_orders(null_totals_shop, tiles=3), "order_id"
    ) == [(3,)]
    assert not collect_rows(anomalies.orders_above_percentile(null_totals_shop))


@pytest.mark.parametrize("name", ["manual_review_orders", "duplicate_orders"])
def test_sorting_does_not_recompute_report(spark, sample_dir, settings, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    report_df = REPORTS[name](Shop.from_parquet(spark, sample_dir))
    records_written, records_read = (
        [
            count
            for partitioning, count, _ in collect_shuffle_metrics(report_df, metric)
            if partitioning.startswith("hash")
        ]
        for metric in ("shuffleRecordsWritten", "recordsRead")
    )
    assert records_written and records_read == records_written


def test_standalone_repeat_rate_does_not_read_payments_or_shipments(spark, sample_dir):
    files = REPORTS["repeat_rate_by_channel"](
        Shop.from_parquet(spark, sample_dir)
    ).inputFiles()
    assert files and not [
        file for file in files if "payments" in file or "shipments" in file
    ]
