"""Check that each query with a SQL definition returns exactly the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_definition
from tillroll.catalog import QUERIES
from tillroll.definitions import has_definition

QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]

# Expected sort order per query. A "-" prefix means descending; nulls always sort lowest.
SORT_KEYS = {
    "above_average_orders": "-order_total_gbp",
    "aov_by_region": "-avg_order_value_gbp",
    "category_performance": "-revenue_gbp",
    "channel_efficiency": "-net_revenue_gbp",
    "cohort_retention": "cohort_month months_since_first_purchase",
    "duplicate_emails": "-duplicate_count email_norm",
    "duplicate_orders": "-duplicate_count order_date",
    "full_analysis_run": "order_month",
    "manual_review_orders": "order_date order_id",
    "mom_growth": "order_month",
    "monthly_kpi_report": "order_month",
    "monthly_kpis": "order_month",
    "orders_above_percentile": "-order_total_gbp",
    "orders_by_status": "-orders",
    "purchase_cadence": "-days_since_previous_order customer_id_clean",
    "rating_by_ship_lag": "ship_lag_bucket",
    "repeat_rate_by_channel": "-repeat_purchase_rate",
    "return_rate_by_category": "-return_rate -returns_count",
    "return_reasons": "return_reason_rank",
    "revenue_by_month": "order_month",
    "rfm_segments": "-total_value_gbp",
    "top_customers": "-net_revenue_gbp customer_id",
    "top_orders": "-order_total_gbp order_id",
    "top_products_by_share": "revenue_rank",
    "top_tile_orders": "-order_total_gbp",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check(spark, name: str, data_dir: str) -> list[tuple]:
    result_df = QUERIES[name](spark, data_dir)
    rows = assert_matches_definition(result_df, name, data_dir)

    sorted_rows = list(rows)
    for key in reversed(SORT_KEYS.get(name, "").split()):
        idx = result_df.columns.index(key.lstrip("-"))
        sorted_rows.sort(
            key=lambda row: (row[idx] is not None, row[idx]),
            reverse=key.startswith("-"),
        )
    assert rows == sorted_rows

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return rows


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected checks concurrently, using separate sessions to isolate temp views."""
    with ThreadPoolExecutor(5) as pool:
        futures = {}
        for item in request.session.items:
            if item.module is request.module:
                name, data_fixture = (
                    item.callspec.params["name"],
                    item.callspec.params["data"],
                )
                data_dir = request.getfixturevalue(data_fixture)
                futures[name, data_fixture] = pool.submit(
                    check, spark.newSession(), name, data_dir
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql_definition(checks, name, data):
    rows = checks[name, data].result()
    assert rows or data == "empty_dir"
