"""Check that approximate queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_result_schema, collect_rows, select
from tillroll.catalog import discover_queries
from tillroll.estimates import queries
from tillroll.schema import SHOP_TABLES
from tillroll.sinks.runs import Run


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customers(spark, data_dir, tmp_path):
    exact_rows = select(
        data_dir,
        """SELECT grouping(month, channel_id), month, channel_id,
        count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM shop_orders)
        WHERE customer_id IS NOT NULL GROUP BY CUBE (month, channel_id) HAVING count(*) > 0""",
    )
    rows = collect_rows(queries.approx_active_customers(spark, data_dir, str(tmp_path)))
    assert len(rows) == len(exact_rows)
    assert {row[:4]: row[4] for row in rows} == pytest.approx(
        {row[:4]: row[4] for row in exact_rows}, rel=0.03, abs=2
    )
    sketches_df = Run.latest(spark, str(tmp_path)).read("customer_sketches")
    assert sketches_df.filter("length(customer_sketch) > 17000").isEmpty()


def test_percentiles(spark, data_dir):
    totals = dict(
        select(
            data_dir,
            """SELECT coalesce(period, 'all'), list(order_total_gbp ORDER BY order_total_gbp)
            FROM (
                SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'undated') AS period
                FROM shop_orders WHERE order_total_gbp IS NOT NULL
            )
            GROUP BY ROLLUP (period) HAVING count(*) > 0""",
        )
    )
    rows = collect_rows(queries.approx_order_value_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (m, p) for m in sorted(totals) for p in (50, 90, 99)
    ]
    for period, percentile, order_count, estimate in rows:
        assert order_count == len(totals[period])
        assert (
            bisect_left(totals[period], estimate)
            <= (percentile / 100 + 0.001) * order_count + 1
        )
        assert (
            bisect_right(totals[period], estimate)
            >= (percentile / 100 - 0.001) * order_count - 1
        )


def test_best_sellers(spark, data_dir):
    line_counts = dict(
        select(
            data_dir, "SELECT product_id, count(product_id) FROM order_items GROUP BY 1"
        )
    )
    exact_total = sum(line_counts.values())
    rows = collect_rows(queries.approx_best_sellers(spark, data_dir))
    assert {row[0] for row in rows} >= {
        p for p, n in line_counts.items() if n >= 0.002 * exact_total
    }
    for product_id, estimate, total_lines in rows:
        assert total_lines == exact_total
        assert line_counts[product_id] >= 0.0015 * exact_total
        assert abs(estimate - line_counts[product_id]) <= 0.0005 * exact_total


def test_column_profile(spark, data_dir):
    exact_rows = select(
        data_dir,
        " UNION ALL ".join(
            f"""SELECT '{name}', '{column}', count(*), count(*) - count({column}),
            count(*) FILTER (trim({column}::VARCHAR) = ''),
            count(DISTINCT {column}) FROM {name}"""
            for name, table in SHOP_TABLES.items()
            for column in table.columns
        ),
    )
    rows = collect_rows(queries.approx_column_profile(spark, data_dir))
    assert len(rows) == 77
    assert {row[:5]: row[5] for row in rows} == pytest.approx(
        {row[:5]: row[5] for row in exact_rows}, rel=0.05, abs=2
    )


@pytest.mark.parametrize("name", discover_queries("estimates"))
def test_result_schema(spark, empty_dir, name):
    assert_result_schema(discover_queries("estimates")[name](spark, empty_dir), name)
