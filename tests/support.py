"""Test helpers for building small shop datasets and comparing query results."""

from __future__ import annotations

import re
import tomllib
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll import Shop
from tillroll.definitions import load_definition
from tillroll.schema import TABLES
from tillroll.session import resolve_output_dir
from tillroll.sinks.folders import Folder

Rows = Sequence[Mapping]

RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_records(columns: str, *values: Sequence) -> list[dict]:
    """Build row dicts from whitespace-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Missing columns are null. Dates may be given as ISO strings and decimals as plain numbers.
    """
    columns = {}
    for column, data_type in TABLES[table_name].columns.items():
        values = [row.get(column) for row in rows]
        arrow_type = _ARROW_TYPES.get(data_type, pa.string())
        if data_type.startswith("decimal"):
            arrow_type = pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        elif data_type in ("date", "timestamp_ntz"):
            parse = (
                date.fromisoformat if data_type == "date" else datetime.fromisoformat
            )
            values = [
                parse(value) if isinstance(value, str) else value for value in values
            ]
        columns[column] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].ddl
    )


def make_shop(spark: SparkSession, **tables: Rows) -> Shop:
    return Shop.from_frames(
        spark, {n: make_df(spark, n, rows) for n, rows in tables.items()}
    )


def add_parquet_file(data_dir: Path, table_name: str, rows: Rows) -> None:
    """Atomically add a Parquet file to a table, so streaming readers never see a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_shop(data_dir: Path, **tables: Rows) -> str:
    """Write all tables to a data directory, leaving unspecified tables empty."""
    for name in TABLES:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_simplified_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Like :func:`collect_rows`, with decimals as floats and dates as strings for brevity."""

    def simplify(value):
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    return [
        tuple(map(simplify, row)) for row in collect_rows(df.select(*(columns or "*")))
    ]


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to nine significant digits."""
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_result_schema(df: DataFrame, query_name: str) -> None:
    """Assert that column names and types match the query's expected schema."""
    actual_schema = ", ".join(
        f"{column} {data_type}" for column, data_type in df.dtypes
    )
    assert actual_schema == " ".join(RESULT_COLUMNS[query_name].split())


def assert_matches_definition(
    df: DataFrame, query_name: str, data_dir: str
) -> list[tuple]:
    """Assert that a DataFrame matches the query's SQL definition, and return its rows."""
    assert_result_schema(df, query_name)
    rows = collect_rows(df)
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(load_definition(query_name))
        assert df.columns == reference.columns
        actual = to_multiset(rows)
        expected = to_multiset(reference.fetchall())
    assert not expected - actual, f"{query_name} lacks {list(expected - actual)[:5]}"
    assert not actual - expected, f"{query_name} also has {list(actual - expected)[:5]}"
    return rows


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against a data directory and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a shuffle-free query and return the number of rows read by its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def list_intermediate_tables(spark: SparkSession) -> set[str]:
    """Return the names of this session's current intermediate tables in the shared directory."""
    session_dir = Path(urlparse(resolve_output_dir(spark, None)).path).parent
    return {table.name for table in session_dir.glob("*")}


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


@contextmanager
def watch_writes(
    stop_before: str | None = None, stop_after: str | None = None
) -> Iterator[list[Path]]:
    """Record the paths of written tables, optionally simulating a crash.

    Raises :class:`Stopped` before writing a path that ends with ``stop_before``, or after
    writing one that ends with ``stop_after``.
    """
    written_paths = []
    original_write = Folder.write_table

    def write_and_record(folder: Folder, *args, **kwargs) -> None:
        if stop_before and folder.path.endswith(stop_before):
            raise Stopped(folder.path)
        original_write(folder, *args, **kwargs)
        written_paths.append(Path(folder.path))
        if stop_after and folder.path.endswith(stop_after):
            raise Stopped(folder.path)

    with mock.patch.object(Folder, "write_table", write_and_record):
        yield written_paths


def collect_shuffle_metrics(
    df: DataFrame, metric_name: str = "shuffleRecordsWritten"
) -> list[tuple[str, int, int]]:
    """Run a query and return (partitioning, metric value, partition count) for each shuffle."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
        if node_name == "Exchange":
            value = node.metrics().apply(metric_name).value()
            shuffles.append(
                (node.outputPartitioning().toString(), value, node.numPartitions())
            )
    return shuffles
