"""Checking and parsing CSV lines by the rules of :mod:`tillroll.sources.csv_format`.

The functions take the columns of ``csv_lines`` and work on batches and streams alike. The lines of
all ten tables are checked in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rows import computed_once
from tillroll.schema import SHOP_TABLES, Table, stored_type
from tillroll.sources.csv_format import (
    ANY_FIELD,
    valid_field,
    valid_line,
    well_formed_line,
)

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
NULL_KEY = "null_key"

# The fields of a well-formed line, with their quotes. Most lines have none and split simply.
_FIELDS = f"""if(
    contains(line_text, '"'),
    regexp_extract_all(line_text || ',', r'({ANY_FIELD}),'),
    split(line_text, ',')
)"""


def _per_table(expression: Callable[[Table], str]) -> str:
    """SQL that evaluates the expression for the line's own table."""
    branches = (
        f"WHEN '{name}' THEN {expression(table)}" for name, table in SHOP_TABLES.items()
    )
    return f"CASE target_table {' '.join(branches)} END"


def _matches(pattern: Callable[[Table], str]) -> str:
    return _per_table(lambda table: f"line_text RLIKE r'{pattern(table)}'")


def _is_valid(field: str, declared: str) -> str:
    return rf"{field} RLIKE r'\A{valid_field(declared)}\z'"


def _value(field: str, declared: str) -> str:
    """SQL for a valid field's typed value."""
    inner = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    text = f"""CASE WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN {inner} ELSE {field} END"""
    return f"try_cast({text} AS {stored_type(declared)})"


def _data_lines(lines: DataFrame) -> DataFrame:
    """The lines that are neither a file's header nor meant for an unknown table."""
    return lines.filter(
        (F.col("line_no") > 1) & F.col("target_table").isin(list(SHOP_TABLES))
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """The data lines with their ``defect``; see :func:`with_defects`."""
    return with_defects(_data_lines(lines))


def with_defects(lines: DataFrame) -> DataFrame:
    """Add the ``defect`` of each ``line_text`` as a row of its ``target_table``.

    That is the first of ``malformed``, ``bad_value`` and ``null_key`` that applies, and null for a
    sound line.
    """
    defect = f"""CASE
        WHEN {_matches(valid_line)}
            THEN if(line_text LIKE ANY (',%', '"",%'), '{NULL_KEY}', NULL)
        WHEN {_matches(well_formed_line)} THEN '{BAD_VALUE}'
        ELSE '{MALFORMED}'
    END"""
    return computed_once(lines, "defect", F.expr(defect))


def is_unreadable() -> Column:
    """Whether a checked line yields no row. A null key alone does not make it so."""
    return F.coalesce(F.col("defect").isin(MALFORMED, BAD_VALUE), F.lit(False))


def typed_rows(checked: DataFrame, name: str, *extra: str) -> DataFrame:
    """One table's readable lines as typed columns, after the ``extra`` columns of the lines."""
    if name not in SHOP_TABLES:
        raise ValueError(f"Not a shop table: {name}")
    lines = checked.filter((F.col("target_table") == name) & ~is_unreadable())
    typed = (
        f"{_value(f'get(fields, {no})', kind)} AS {column}"
        for no, (column, kind) in enumerate(SHOP_TABLES[name].columns.items())
    )
    return computed_once(lines, "fields", F.expr(_FIELDS)).selectExpr(*extra, *typed)


def with_keys(checked: DataFrame) -> DataFrame:
    """Add ``keys``: a sound line's primary key and then its foreign keys, as numbers."""

    def keys(table: Table) -> str:
        places = map(list(table.columns).index, [table.key, *table.foreign_keys])
        numbers = (
            f"""try_cast(nullif(btrim(fields[{no}], '"'), '') AS bigint)"""
            for no in places
        )
        return f"array({', '.join(numbers)})"

    return (
        computed_once(checked, "fields", F.when(F.isnull("defect"), F.expr(_FIELDS)))
        .withColumn("keys", F.expr(_per_table(keys)))
        .drop("fields")
    )


def readable_keys(lines: DataFrame) -> DataFrame:
    """``table_name`` and ``key_value`` of each well-formed line whose key is valid or null."""
    key = "substring_index(line_text, ',', 1)"
    return (
        _data_lines(lines)
        .filter(f"{_matches(well_formed_line)} AND {_is_valid(key, 'bigint')}")
        .selectExpr(
            "target_table AS table_name", f"{_value(key, 'bigint')} AS key_value"
        )
    )


def invalid_fields(lines: DataFrame) -> DataFrame:
    """``table_name`` and ``column_name`` of each field of a well-formed line that is not valid."""
    names = _per_table(lambda table: f"array{tuple(table.columns)}[place]")
    declared = _per_table(lambda table: f"array{tuple(table.columns.values())}[place]")
    kinds = sorted(
        {kind for table in SHOP_TABLES.values() for kind in table.columns.values()}
    )
    checks = " ".join(
        f"WHEN '{kind}' THEN {_is_valid('field', kind)}" for kind in kinds
    )
    fields = (
        check_lines(lines)
        .filter(F.col("defect") == BAD_VALUE)
        .selectExpr("target_table", f"posexplode({_FIELDS}) AS (place, field)")
    )
    return (
        computed_once(fields, "kind", F.expr(declared))
        .filter(f"NOT CASE kind {checks} END")
        .selectExpr("target_table AS table_name", f"{names} AS column_name")
    )


def quarantined(refused: DataFrame, reason: str = "defect") -> DataFrame:
    """What it takes to find and repair refused lines: their place, text and reason."""
    place = ("line_id", "target_table", "file_name", "line_no")
    return refused.select(*place, "line_text", F.col(reason).alias("reason"))
