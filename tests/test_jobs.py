"""Tests for batch job outputs, idempotency and recovery after interruption."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    add_parquet_file,
    assert_matches_definition,
    to_multiset,
    make_df,
    make_shop,
    collect_simplified_rows,
    make_records,
    collect_rows,
    watch_writes,
    write_shop,
)
from tillroll import Shop
from tillroll.plans import audit, queries, views
from tillroll.plans.kpi_refresh import open_kpi_table, refresh_months
from tillroll.plans.order_upserts import MergedOrders
from tillroll.plans.report_pack import REPORTS
from tillroll.quality import integrity, profile
from tillroll.reports import sales
from tillroll.schema import CUSTOMERS, ORDERS, PAYMENTS, SHOP_TABLES
from tillroll.sinks.folders import Folder
from tillroll.sinks.runs import Run

# Synthetic export. Customer 2 is rejected for an invalid date, which cascades to its order and
# payment.
CSV_EXPORT = {
    "customers.csv": [CUSTOMERS.header, "1,,,,,,,,,,", "2,,,,2024-02-30,,,,,,"],
    "orders.csv": [
        ORDERS.header,
        "10,1,2024-01-05,,,,,,,,,20.001",
        "10,1,2024-01-05,,,,,,,,,20.00",
        "010,1,2024-03-05,,,,,,,,,99.00",
        "11,2,2024-01-06,,,,,,,,,30.00",
    ],
    "payments.csv": [PAYMENTS.header, "1,10,,,Paid,20,5", "2,11,,,Paid,30,0"],
}


def test_load_enforces_key_constraints_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path
):
    outcomes = collect_rows(queries.load_csv_export(spark, awkward_dir, str(tmp_path)))
    run = Run.latest(spark, str(tmp_path))
    loaded_shop = Shop.from_parquet(spark, f"{run.folder.path}/tables")

    assert integrity.stored_key_violations(loaded_shop).isEmpty()
    assert integrity.foreign_key_violations(loaded_shop).isEmpty()
    loaded_counts = Counter(
        table for _, table, _, outcome in outcomes if outcome == "loaded"
    )
    assert dict(collect_rows(profile.row_counts(loaded_shop))) == loaded_counts
    rejected = sorted(
        (line_id, outcome) for line_id, _, _, outcome in outcomes if outcome != "loaded"
    )
    assert (
        sorted(collect_simplified_rows(run.read("quarantine"), "line_id", "reason"))
        == rejected
    )
    assert len({reason for _, reason in rejected}) == 5


def test_interrupted_analysis_resumes_and_skips_completed_stages(spark, tmp_path):
    data_dir = tmp_path / "export"
    output_dir = str(tmp_path / "output")
    data_dir.mkdir()
    for name, lines in CSV_EXPORT.items():
        (data_dir / name).write_text("\n".join(lines))

    with watch_writes(
        stop_before="reports/mom_growth"
    ) as initial_writes, pytest.raises(Stopped):
        queries.full_analysis_run(spark, str(data_dir), output_dir)
    with pytest.raises(FileNotFoundError):
        Run.latest(spark, output_dir)
    with watch_writes() as resumed_writes:
        kpis_df = queries.full_analysis_run(spark, str(data_dir), output_dir)

    assert not set(initial_writes) & set(resumed_writes)
    assert {"mom_growth", "report_index"} <= {path.name for path in resumed_writes}
    assert not [path for path in resumed_writes if "tables" in path.parts]
    assert collect_simplified_rows(kpis_df) == [("2024-01", 1, 1, 20, 15, 20)]
    assert collect_simplified_rows(
        spark.sql("SELECT order_id, net_revenue_gbp FROM vw_orders_clean")
    ) == [(10, 15)]
    run = Run.latest(spark, output_dir)
    assert all(run.has(f"audit/{name}") for name in audit.CHECKS)
    assert all(run.has(f"reports/{name}") for name in REPORTS)
    assert sorted(
        collect_simplified_rows(
            run.read("quarantine"), "file_name", "line_no", "reason"
        )
    ) == [
        ("customers.csv", 3, "bad_value"),
        ("orders.csv", 2, "bad_value"),
        ("orders.csv", 4, "duplicate_key"),
        ("orders.csv", 5, "missing_parent"),
        ("payments.csv", 3, "missing_parent"),
    ]


def test_interrupted_run_is_not_resumed_when_input_changes(spark, tmp_path):
    data_dir = write_shop(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    with watch_writes(stop_before="audit/summary"), pytest.raises(Stopped):
        queries.raw_quality_audit(spark, data_dir, output_dir)
    add_parquet_file(tmp_path / "data", "reviews", [{"review_id": 1}])
    assert (
        dict(collect_rows(queries.raw_quality_audit(spark, data_dir, output_dir)))[
            "rows_reviews"
        ]
        == 1
    )


def test_audit_writes_all_check_results(spark, awkward_dir, tmp_path):
    queries.raw_quality_audit(spark, awkward_dir, str(tmp_path))
    run = Run.latest(spark, str(tmp_path))
    for name in audit.CHECKS:
        assert_matches_definition(run.read(f"audit/{name}"), name, awkward_dir)


def test_report_pack_writes_all_reports(spark, awkward_dir, tmp_path):
    queries.report_pack(spark, awkward_dir, str(tmp_path))
    run = Run.latest(spark, str(tmp_path))
    for name in REPORTS:
        assert_matches_definition(run.read(f"reports/{name}"), name, awkward_dir)


def test_register_views_replaces_existing_views(spark, empty_dir, awkward_dir):
    views.register_views(Shop.from_parquet(spark, empty_dir))
    assert len(views.register_views(Shop.from_parquet(spark, awkward_dir))) == 17
    for view in views.VIEWS:
        view_df = spark.sql(f"SELECT * FROM {view}")
        assert_matches_definition(view_df, view.removeprefix("vw_"), awkward_dir)


def test_upsert_handles_out_of_order_and_replayed_batches(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_shop(tmp_path / "data", **tables)
    updates = random.Random(0).sample(
        tables["order_updates"], len(tables["order_updates"])
    )

    for batch in (updates[200:], updates[:90], updates[200:], updates[90:200]):
        base_orders_df = Shop.from_parquet(spark, data_dir).orders
        merged = MergedOrders(Folder(spark, str(tmp_path / "output")), base_orders_df)
        merged.merge(make_df(spark, "order_updates", batch))

    assert_matches_definition(merged.read(), "upsert_orders", data_dir)
    null_key_updates = {
        (update["update_id"],) for update in updates if update["order_id"] is None
    }
    assert sorted(
        collect_simplified_rows(merged.quarantine.read(), "update_id")
    ) == sorted(null_key_updates)


def test_refresh_writes_only_affected_months_and_handles_order_date_changes(
    spark, tmp_path
):
    orders = make_records(
        "order_id order_date order_total_gbp",
        (1, "2024-01-10", 10),
        (2, "2024-02-10", 20),
    )
    updates = make_records(
        "update_id order_id order_date order_total_gbp",
        (1, 2, None, 25),
        (2, 2, "2024-04-01", 30),
    )
    shop = make_shop(spark, shop_orders=orders)

    def refresh_kpis(batch):
        table = open_kpi_table(Folder(spark, str(tmp_path)), shop)
        with watch_writes() as written_paths:
            refresh_months(table, shop, make_df(spark, "order_updates", batch))
        assert ("2024-01",) not in collect_simplified_rows(
            spark.read.parquet(*map(str, written_paths)), "order_month"
        )
        return set(
            collect_simplified_rows(
                table.read(), "order_month", "gross_revenue_gbp", "refreshed"
            )
        )

    assert refresh_kpis(updates[:1]) == {("2024-01", 10, False), (None, 25, True)}
    assert refresh_kpis(updates) == {("2024-01", 10, False), ("2024-04", 30, True)}
    assert refresh_kpis(updates) == {("2024-01", 10, False), ("2024-04", 30, True)}


def test_sql_using_fold_matches_report(spark, awkward_dir):
    session = spark.newSession()
    shop = Shop.from_parquet(session, awkward_dir)
    group_by_sql = (
        "SELECT min(order_status), count(*) FROM Orders GROUP BY fold(order_status)"
    )
    assert views.register_views(shop, short_names=True, named_in=group_by_sql) == [
        "orders"
    ]

    report = dict(collect_rows(sales.orders_by_status(shop)))
    assert dict(collect_rows(session.sql(group_by_sql))) == report
    for filter_clause in (
        "WHERE fold(order_status) = fold('cançelled')",
        "JOIN VALUES ('cançelled') wanted (label) ON fold(order_status) = fold(label)",
    ):
        assert (
            session.sql(f"SELECT * FROM orders {filter_clause}").count()
            == report["CANCELLED"]
        )


def test_validation_writes_key_and_length_violations(spark, tmp_path):
    categories = make_records(
        "category_id category_code", (1, "eleven long"), (1, None), (None, "x")
    )
    data_dir = write_shop(tmp_path / "data", categories=categories)
    output_dir = str(tmp_path / "output")
    assert queries.stored_table_validation(spark, data_dir, output_dir).count() == 36
    run = Run.latest(spark, output_dir)
    assert set(collect_simplified_rows(run.read("key_violations"))) == {
        ("categories", 1, 2),
        ("categories", None, 1),
    }
    assert collect_simplified_rows(run.read("overlong_values")) == [
        ("categories", 1, "category_code", "eleven long")
    ]


def test_deduplication_accounts_for_all_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    with watch_writes(stop_before="removed/reviews"), pytest.raises(Stopped):
        queries.deduplicate_shop_tables(spark, awkward_dir, str(tmp_path))
    queries.deduplicate_shop_tables(spark, awkward_dir, str(tmp_path))
    run = Run.latest(spark, str(tmp_path))
    deduped_dir = f"{run.folder.path}/tables"
    source = Shop.from_parquet(spark, awkward_dir)
    deduped = Shop.from_parquet(spark, deduped_dir)

    for name in SHOP_TABLES:
        output_df = deduped.table(name)
        if run.has(f"removed/{name}"):
            assert run.read(f"removed/{name}").exceptAll(source.table(name)).isEmpty()
            output_df = output_df.union(run.read(f"removed/{name}"))
        actual_df, expected_df = (
            df.drop("customer_id") for df in (output_df, source.table(name))
        )
        assert to_multiset(collect_rows(actual_df)) == to_multiset(
            collect_rows(expected_df)
        )
    before_df, after_df = (
        integrity.foreign_key_violations(shop).drop("row_count")
        for shop in (source, deduped)
    )
    assert set(collect_rows(after_df)) <= set(collect_rows(before_df))
    assert queries.deduplicate_shop_tables(spark, deduped_dir).isEmpty()
