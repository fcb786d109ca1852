"""Key and type constraint checks. Files enforce neither, so entire tables are validated."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rows import union_all
from tillroll.schema import SHOP_TABLES, Table
from tillroll.sources.csv_lines import find_invalid_fields, extract_primary_keys
from tillroll.sources.shop import Shop

_CHECK_COLUMNS = (
    "column_name",
    "check_name",
    "overlong",
    "declared_length",
    "longest_length",
)


def _find_null_or_duplicate_keys(keys: DataFrame) -> DataFrame:
    return (
        keys.groupBy("table_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter(F.isnull("key_value") | (F.col("row_count") > 1))
    )


def primary_key_violations(lines: DataFrame) -> DataFrame:
    """Find null and duplicate primary keys in the well-formed lines of a CSV export."""
    return _find_null_or_duplicate_keys(extract_primary_keys(lines))


def stored_key_violations(shop: Shop) -> DataFrame:
    """Find null and duplicate primary keys in tables that bypassed the CSV load."""
    return _find_null_or_duplicate_keys(
        union_all(
            shop.table(name).select(
                F.lit(name).alias("table_name"), F.col(t.key).alias("key_value")
            )
            for name, t in SHOP_TABLES.items()
        )
    )


def overlong_values(shop: Shop) -> DataFrame:
    """Return each stored ``value`` over its declared length, with its table, column and key."""

    def find_length_violations(table: Table) -> DataFrame:
        too_long = {
            name: F.length(name) > max_len
            for name, max_len in table.text_lengths.items()
        }
        value_columns = (
            F.when(condition, F.col(name)).alias(name)
            for name, condition in too_long.items()
        )
        id_columns = F.lit(table.name).alias("table_name"), F.col(table.key).alias(
            "key_value"
        )
        return (
            shop.table(table.name)
            .filter(reduce(or_, too_long.values()))
            .select(*id_columns, *value_columns)
            .unpivot(["table_name", "key_value"], None, "column_name", "value")
            .filter(F.isnotnull("value"))
        )

    return union_all(
        find_length_violations(table)
        for table in SHOP_TABLES.values()
        if table.text_lengths
    )


def validate_constraints(shop: Shop, key_violations: DataFrame) -> DataFrame:
    """Return a pass/fail result for each primary key and length constraint on the stored tables.

    ``key_violations`` is the result of :func:`stored_key_violations`. Every table is scanned once.
    """

    def check_table(table: Table) -> DataFrame:
        checks = [f"'{table.key}', 'primary_key', 0L, int(NULL), int(NULL)"] + [
            f"'{name}', 'max_length', count_if(len({name}) > {max_len}), {max_len}, max(len({name}))"
            for name, max_len in table.text_lengths.items()
        ]
        stack_expr = f"stack({len(checks)}, {', '.join(checks)}) AS ({', '.join(_CHECK_COLUMNS)})"
        return shop.table(table.name).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count", stack_expr
        )

    key_violation_counts = key_violations.groupBy("table_name").agg(
        F.lit("primary_key").alias("check_name"), F.sum("row_count").alias("bad_keys")
    )
    violation_count = F.coalesce("bad_keys", "overlong")
    return (
        union_all(map(check_table, SHOP_TABLES.values()))
        .join(key_violation_counts, ["table_name", "check_name"], "left")
        .select(
            "table_name",
            "column_name",
            "check_name",
            "row_count",
            violation_count.alias("violating_rows"),
            "declared_length",
            "longest_length",
            (violation_count == 0).alias("passed"),
        )
    )


def foreign_key_violations(shop: Shop) -> DataFrame:
    """Return orphaned foreign key values with the number of child rows referencing each.

    Every table is scanned once for all its keys. A single aggregation then groups each parent key
    with its references, keeping a separate count for each foreign key to that parent.
    """
    fks_by_parent = defaultdict(list)
    for table in SHOP_TABLES.values():
        for column, parent in table.foreign_keys.items():
            fks_by_parent[parent].append((table.name, column))

    # Key index 0 (the "counter" column) marks the parent's own rows.
    stack_rows_by_table = defaultdict(list)
    for parent_index, (parent, fks) in enumerate(fks_by_parent.items()):
        for key_index, (name, column) in enumerate(
            [(parent, SHOP_TABLES[parent].key), *fks]
        ):
            stack_rows_by_table[name].append(f"{parent_index}, {key_index}, {column}")
    stacked_keys = union_all(
        shop.table(name).selectExpr(f"stack({len(rows)}, {', '.join(rows)})")
        for name, rows in stack_rows_by_table.items()
    )

    fk_indices = range(1, max(map(len, fks_by_parent.values())) + 1)
    fk_counts = F.array(
        *(F.count_if(F.col("counter") == key_index) for key_index in fk_indices)
    )
    fk_lookup = F.lit([[list(fk) for fk in fks] for fks in fks_by_parent.values()])
    fk = fk_lookup[F.col("parent")][F.col("link")]
    return (
        stacked_keys.toDF("parent", "counter", "key_value")
        .filter(F.isnotnull("key_value"))
        .groupBy("parent", "key_value")
        .agg(F.min("counter").alias("first_counter"), fk_counts.alias("counts"))
        .filter(F.col("first_counter") > 0)
        .select(
            "parent", "key_value", F.posexplode("counts").alias("link", "row_count")
        )
        .filter(F.col("row_count") > 0)
        .select(
            fk[0].alias("table_name"),
            fk[1].alias("column_name"),
            "key_value",
            "row_count",
        )
    )


def type_violations(lines: DataFrame) -> DataFrame:
    """Count CSV fields that are too long, out of range or of the wrong type by table and column."""
    per_column = find_invalid_fields(lines).groupBy("table_name", "column_name")
    return per_column.agg(F.count("*").alias("row_count"))
