"""Load a CSV export into ten typed tables, enforcing key uniqueness and referential integrity."""

from __future__ import annotations

from collections.abc import Callable
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import union_all
from tillroll.schema import SHOP_TABLES, Table
from tillroll.session import run_concurrently, scratch_tables
from tillroll.sinks.runs import Run, publish
from tillroll.sources.csv_lines import (
    validate_lines,
    is_unparseable,
    to_quarantine_records,
    parse_typed_rows,
    with_keys,
)
from tillroll.sources.shop import Shop, table_path

MISSING_PARENT = "missing_parent"
DUPLICATE_KEY = "duplicate_key"
LOADED = "loaded"

# Uses the data directory layout, so every other job can read the loaded tables as input.
TABLES_FOLDER = "tables"
_STAGED_LINES_PATH = "staging/lines"


def read_csv_table(
    lines: DataFrame, table_name: str, output_dir: str | None = None
) -> DataFrame:
    """Return one table's typed rows and quarantine unparseable lines. Keys are not validated."""
    validated_lines = validate_lines(lines.filter(F.col("target_table") == table_name))
    typed_rows = parse_typed_rows(validated_lines, table_name, "line_id")
    publish(
        to_quarantine_records(validated_lines.filter(is_unparseable())),
        output_dir,
        "quarantine",
    )
    return typed_rows


def load_tables(read_lines: Callable[[], DataFrame], run: Run) -> Shop:
    """Write the typed tables, quarantine rejected lines and return the loaded shop.

    An otherwise valid line is rejected if a foreign key matches no loaded parent or, failing that,
    if it duplicates the key of an earlier loaded line. Tables are loaded in dependency order, so
    rejections cascade and a parent may appear after its child in the export.
    """
    spark = run.folder.spark
    with scratch_tables():
        staged_lines = run.save(
            _STAGED_LINES_PATH,
            lambda: _validate_for_staging(read_lines()),
            partition_by=["target_table"],
        )
    shop = Shop(spark, lambda name: run.read(table_path(TABLES_FOLDER, name)))

    def load_table(name: str) -> None:
        valid_lines = staged_lines.filter(
            (F.col("target_table") == name) & F.isnull("defect")
        )
        rejects = run.save(
            _rejects_path(name),
            lambda: _find_key_violations(valid_lines, SHOP_TABLES[name], shop),
        )
        accepted_lines = valid_lines.join(rejects, "line_id", "left_anti")
        run.save(
            table_path(TABLES_FOLDER, name),
            lambda: parse_typed_rows(accepted_lines, name),
        )

    sorter = TopologicalSorter(
        {t.name: t.foreign_keys.values() for t in SHOP_TABLES.values()}
    )
    sorter.prepare()
    while sorter.is_active():
        sorter.done(*run_concurrently(spark, load_table, sorter.get_ready()))

    rejected_lines = get_line_outcomes(run).filter(F.col("outcome") != LOADED)
    run.save(
        "quarantine", lambda: to_quarantine_records(rejected_lines, reason="outcome")
    )
    return shop


def get_line_outcomes(run: Run) -> DataFrame:
    """Return each data line with its load ``outcome`` and, if well-formed, its ``key_value``."""
    rejects = union_all(run.read(_rejects_path(name)) for name in SHOP_TABLES)
    return (
        run.read(_STAGED_LINES_PATH)
        .join(rejects, "line_id", "left")
        .withColumn("key_value", F.get("keys", 0))
        .withColumn("outcome", F.coalesce("defect", "refusal", F.lit(LOADED)))
    )


def _rejects_path(table_name: str) -> str:
    return f"staging/refusals/{table_name}"


def _validate_for_staging(lines: DataFrame) -> DataFrame:
    """Validate all lines once and extract their keys, so key checks never shuffle raw text."""
    return with_keys(validate_lines(lines))


def _find_key_violations(valid_lines: DataFrame, table: Table, shop: Shop) -> DataFrame:
    """Return ``line_id`` and ``refusal`` for otherwise valid lines that violate key constraints."""
    key_columns = [table.key, *table.foreign_keys]
    lines = valid_lines.select(
        "line_id", *(F.get("keys", i).alias(n) for i, n in enumerate(key_columns))
    )
    is_orphan = F.lit(False)
    for column, parent in table.foreign_keys.items():
        parent_key_alias = f"found_{column}"
        parent_keys = shop.table(parent).select(
            F.col(SHOP_TABLES[parent].key).alias(parent_key_alias)
        )
        lines = lines.join(
            parent_keys, F.col(column) == F.col(parent_key_alias), "left"
        )
        is_orphan |= F.isnotnull(column) & F.isnull(parent_key_alias)
    flagged_lines = lines.select("line_id", table.key, is_orphan.alias("orphaned"))

    duplicate_keys = (
        flagged_lines.groupBy(table.key)
        .agg(
            F.min(F.when(~F.col("orphaned"), F.col("line_id"))).alias("loaded_line_id"),
            F.count("*").alias("lines"),
        )
        .filter(F.col("lines") > 1)
    )
    reject_reason = F.when(F.col("orphaned"), MISSING_PARENT).when(
        F.col("line_id") > F.col("loaded_line_id"), DUPLICATE_KEY
    )
    return (
        join_lookup(flagged_lines, duplicate_keys, [table.key], "left")
        .select("line_id", reject_reason.alias("refusal"))
        .filter(F.isnotnull("refusal"))
    )
