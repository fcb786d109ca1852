"""The command line: list the queries, run one, or run SQL on the published views."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import AREAS, QUERIES, discover_queries
from tillroll.plans.views import register_views
from tillroll.session import build_session
from tillroll.sinks.runs import publish
from tillroll.sources.shop import Shop


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _list_queries()
        return
    if arguments.every and arguments.name not in discover_queries("streaming"):
        parser.error("--every applies to streaming jobs only")

    spark = build_session(arguments.master)
    handler = _run_sql if arguments.command == "sql" else _run
    handler(spark, arguments).show(arguments.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="folder with the tables or the CSV export"
    )
    common.add_argument(
        "--output", help="folder to write to; reuse it to resume or replace a run"
    )
    common.add_argument("--rows", type=int, default=30, help="how many rows to print")
    common.add_argument("--master", help="Spark master, unless spark-submit names one")

    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.set_defaults(every=None)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show every query and what it is for")
    run_parser = commands.add_parser(
        "run", parents=[common], help="run one query or job"
    )
    run_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    run_parser.add_argument(
        "--every", help="keep a streaming job running, e.g. '1 minute'"
    )
    sql_parser = commands.add_parser(
        "sql", parents=[common], help="query the tables and cleaned views"
    )
    sql_parser.add_argument("statement")
    return parser


def _list_queries() -> None:
    for area in AREAS:
        print(area)
        for name, query in discover_queries(area).items():
            print(f"  {name:<32}{inspect.getdoc(query).splitlines()[0]}")


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a query and optionally publish it. Jobs that take ``output_dir`` do their own writes."""
    query = QUERIES[arguments.name]
    if "output_dir" in inspect.signature(query).parameters:
        trigger_kwargs = {"every": arguments.every} if arguments.every else {}
        return query(spark, arguments.data, arguments.output, **trigger_kwargs)
    return _publish_if_requested(
        query(spark, arguments.data), arguments.output, arguments.name
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    shop = Shop.from_parquet(spark, arguments.data)
    register_views(shop, short_names=True, named_in=arguments.statement)
    return _publish_if_requested(
        spark.sql(arguments.statement), arguments.output, "result"
    )


def _publish_if_requested(
    result: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    return publish(result, output_dir, name) if output_dir else result
