"""Test the command-line interface."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_definition
from tillroll.catalog import QUERIES
from tillroll.cli import main
from tillroll.sinks.runs import Run


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize("name", ["top_orders", "order_ledger"])
def test_run_saves_result(spark, awkward_dir, tmp_path, name):
    main(["run", name, "--data", awkward_dir, "--output", str(tmp_path)])
    assert_matches_definition(
        Run.latest(spark, str(tmp_path)).read(name), name, awkward_dir
    )


def test_sql_resolves_views_and_table_aliases(spark, awkward_dir, capsys):
    statement = "SELECT sum(orders) = (SELECT count(*) FROM orders) AS agree FROM vw_monthly_kpis"
    main(["sql", statement, "--data", awkward_dir])
    assert "true" in capsys.readouterr().out


def test_run_rejects_trigger_interval_for_batch_queries(awkward_dir):
    with pytest.raises(SystemExit):
        main(["run", "top_orders", "--data", awkward_dir, "--every", "1 minute"])
