"""Deduplication of accounts and orders that keeps related shop tables consistent."""

from __future__ import annotations

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.cleaning.customers import account_mapping
from tillroll.functions.rules import DUPLICATE_ORDER_KEY
from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import union_all
from tillroll.plans.load import TABLES_FOLDER
from tillroll.schema import CUSTOMERS, ITEMS, ORDERS, SHOP_TABLES, Table
from tillroll.session import run_concurrently
from tillroll.sinks.runs import Run
from tillroll.sources.shop import Shop, table_path

MERGED = "merged"
DUPLICATE = "duplicate"
PARENT_REMOVED = "parent_removed"
REPOINTED = "repointed"

# Deletes from these tables cascade to their child rows.
_CASCADE_DELETE_TABLES = (ORDERS.name, ITEMS.name)
_AFFECTED_PARENT_TABLES = {CUSTOMERS.name, *_CASCADE_DELETE_TABLES}
_AFFECTED_TABLES = [
    name
    for name, t in SHOP_TABLES.items()
    if _AFFECTED_PARENT_TABLES & {name, *t.foreign_keys.values()}
]


def write_deduplicated(shop: Shop, run: Run) -> DataFrame:
    """Write the ten deduplicated tables, the removed rows and a change log; return the log.

    Accounts that share an email are merged, and their orders and reviews are remapped to the
    surviving account. Orders with the same non-null customer, date and total are then deduplicated,
    keeping the lowest id and cascading deletes to child rows. Each table's changes are computed
    from its keys alone and saved before being applied, so a resumed run applies the same changes.
    """

    def write_table(name: str) -> None:
        table, rows = SHOP_TABLES[name], shop.table(name)
        if name not in _AFFECTED_TABLES:
            run.save(table_path(TABLES_FOLDER, name), lambda: rows)
            return
        changes = run.save(
            f"changes/{name}", lambda: _build_change_log(shop, table, run)
        )
        deletes = changes.filter(F.col("action") != REPOINTED)
        run.save(f"removed/{name}", lambda: rows.join(deletes, table.key, "left_semi"))
        run.save(
            table_path(TABLES_FOLDER, name),
            lambda: _apply_changes(rows, table, changes),
        )

    sorter = TopologicalSorter(
        {
            t.name: _AFFECTED_PARENT_TABLES & {*t.foreign_keys.values()}
            for t in SHOP_TABLES.values()
        }
    )
    sorter.prepare()
    while sorter.is_active():
        sorter.done(*run_concurrently(shop.spark, write_table, sorter.get_ready()))

    change_logs = (
        run.read(f"changes/{name}")
        .withColumnRenamed(SHOP_TABLES[name].key, "row_id")
        .select(F.lit(name).alias("table_name"), "*")
        for name in _AFFECTED_TABLES
    )
    return run.save("log", lambda: union_all(change_logs))


def _build_change_log(shop: Shop, table: Table, run: Run) -> DataFrame:
    """Return the key, ``action`` and ``target_id`` of each row to delete or update in a table."""
    if table is CUSTOMERS:
        merged = account_mapping(shop).filter(F.col("survivor_id") != F.col(table.key))
        return merged.selectExpr(
            table.key, f"'{MERGED}' AS action", "survivor_id AS target_id"
        )

    rows, rules = shop.table(table.name), []
    for column, parent in table.foreign_keys.items():
        if parent in _CASCADE_DELETE_TABLES:
            parent_deletes = run.read(f"changes/{parent}").filter(
                F.col("action") != REPOINTED
            )
            rows = rows.join(
                parent_deletes.select(column, F.lit(True).alias(f"no_{column}")),
                column,
                "left",
            )
            rules.append(
                (F.col(f"no_{column}"), PARENT_REMOVED, F.lit(None).cast("bigint"))
            )
    if CUSTOMERS.key in table.foreign_keys:
        survivor_mapping = run.read(f"changes/{CUSTOMERS.name}").drop("action")
        rows = rows.join(survivor_mapping, CUSTOMERS.key, "left")
        rules.append((F.isnotnull("target_id"), REPOINTED, F.col("target_id")))
    if table is ORDERS:
        rows = _with_original_order_id(
            rows.withColumn("customer_id", F.nvl("target_id", "customer_id"))
        )
        rules.insert(
            0, (F.col("order_id") > F.col("original"), DUPLICATE, F.col("original"))
        )

    change_exprs = (
        F.when(
            condition,
            F.struct(F.lit(action).alias("action"), target.alias("target_id")),
        )
        for condition, action, target in rules
    )
    changes = rows.select(table.key, F.coalesce(*change_exprs).alias("change"))
    return changes.filter(F.isnotnull("change")).select(table.key, "change.*")


def _with_original_order_id(orders: DataFrame) -> DataFrame:
    """Add the lowest id as ``original`` to orders sharing a fully non-null deduplication key."""
    duplicates = (
        orders.dropna(subset=DUPLICATE_ORDER_KEY)
        .groupBy(*DUPLICATE_ORDER_KEY)
        .agg(F.min("order_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return join_lookup(orders, duplicates, DUPLICATE_ORDER_KEY, "left")


def _apply_changes(rows: DataFrame, table: Table, changes: DataFrame) -> DataFrame:
    result = rows.join(changes, table.key, "left").filter(
        f"nvl(action = '{REPOINTED}', true)"
    )
    if CUSTOMERS.key in table.foreign_keys:
        result = result.withColumn(CUSTOMERS.key, F.nvl("target_id", CUSTOMERS.key))
    return result.select(*table.columns)
