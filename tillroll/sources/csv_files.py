"""Read CSV export files as typed rows, or as numbered lines for the load job to validate.

Nothing is skipped silently. Each file's header must list its table's columns in order
(case-insensitive), and a file name that matches no table is an error.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.joins import join_lookup
from tillroll.schema import SHOP_TABLES, TABLE_ALIASES
from tillroll.session import checkpoint
from tillroll.sinks.folders import Folder
from tillroll.sources.csv_lines import (
    is_unparseable,
    parse_typed_rows,
    with_validation_errors,
)
from tillroll.sources.shop import read_table, table_path

_SPLIT_KEYS = ("file_name", "file_path", "split_start")
_CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
_TABLE_NAME_PATTERN = rf"(?i)^({'|'.join([*SHOP_TABLES, *TABLE_ALIASES])})(?![a-z])"
# A delimiter that never occurs in the data, so Spark's CSV reader returns whole lines.
_UNUSED_DELIMITER = "\x1f\x1e\x1d\x1c"


def load_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Load a table from a CSV file or folder with its declared schema, in a single scan.

    Reading fails with a descriptive error on a wrong or missing header, a malformed line or a
    value that is invalid for its type. Blank lines are ignored. To quarantine unparseable lines
    and validate keys as well, use :mod:`tillroll.plans.load`.
    """
    if table_name not in SHOP_TABLES:
        raise ValueError(f"Not a shop table: {table_name}")
    # Using the full header as the only column name makes the reader validate each file's header.
    line_schema = StructType().add(SHOP_TABLES[table_name].header, "string")
    lines_df = spark.read.csv(
        path,
        line_schema,
        sep=_UNUSED_DELIMITER,
        quote="",
        header=True,
        enforceSchema=False,
    ).select("*", "_metadata.file_name", F.lit(table_name))
    validated_df = with_validation_errors(
        lines_df.toDF("line_text", "file_name", "target_table")
    )
    error_message = F.format_string(
        "%s: %s in the line %s", "file_name", "defect", "line_text"
    )
    defect_or_raise = F.when(is_unparseable(), F.raise_error(error_message)).otherwise(
        F.col("defect")
    )
    return parse_typed_rows(
        validated_df.withColumn("defect", defect_or_raise), table_name
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all CSV files under a folder into the ``csv_lines`` schema.

    File names must start with the table name, as in ``Customers.csv`` or ``orders_feb.csv.gz``.
    """
    text_df = spark.read.options(
        pathGlobFilter=_CSV_GLOB, recursiveFileLookup=True
    ).text(folder)
    file_names = {unquote(path.rpartition("/")[2]) for path in text_df.inputFiles()}
    if unknown_files := sorted(
        name for name in file_names if not re.match(_TABLE_NAME_PATTERN, name)
    ):
        raise ValueError(
            f"Not named after a shop table: {', '.join(unknown_files[:20])}"
        )
    return _with_line_numbers(text_df)


def resolve_export_path(spark: SparkSession, data_dir: str) -> str:
    """Return the ``csv_lines`` table path if it exists, otherwise the folder of CSV files."""
    csv_lines_path = table_path(data_dir, "csv_lines")
    return csv_lines_path if Folder(spark, csv_lines_path).exists() else data_dir


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's lines from the ``csv_lines`` table, falling back to the raw CSV files."""
    if resolve_export_path(spark, data_dir) == data_dir:
        return read_csv_files(spark, data_dir)
    return read_table(spark, data_dir, "csv_lines")


def _infer_table_from_file_name() -> Column:
    prefix = F.lower(F.regexp_extract("file_name", _TABLE_NAME_PATTERN, 1))
    return F.coalesce(
        *(F.when(prefix == alias, name) for alias, name in TABLE_ALIASES.items()),
        prefix,
    )


def _infer_table_from_header() -> Column:
    """Return the table whose header matches the line, or null. Column names may be quoted."""
    normalised_line = F.lower(F.replace("line_text", F.lit('"')))
    return F.coalesce(
        *(
            F.when(normalised_line == table.header, name)
            for name, table in SHOP_TABLES.items()
        )
    )


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` and a global ``line_id`` ordered by file name and line number.

    Large files are read in splits by multiple tasks, so a line's number is its position within
    its split plus the line count of the preceding splits. Headers are validated eagerly.
    """
    raw_lines_df = text_df.select(
        "_metadata.file_name",
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )
    # Checkpoint to keep the generated IDs stable. They are consecutive within a split.
    lines_df = checkpoint(
        raw_lines_df.withColumn("serial", F.monotonically_increasing_id())
    )

    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("lines"),
        F.max("serial").alias("last"),
        F.min_by("line_text", "serial").alias("line_text"),
    )
    target_table = _infer_table_from_file_name()
    error_message = F.format_string(
        "%s: line 1 is not the header of %s", "file_path", target_table
    )
    passes_header_check = (F.col("split_start") > 0) | (
        _infer_table_from_header() == target_table
    )
    global_window = Window.orderBy(*_SPLIT_KEYS)
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = splits_df.select(
        *_SPLIT_KEYS,
        (F.sum("lines").over(global_window) - F.col("last")).alias("to_line_id"),
        (F.sum("lines").over(file_window) - F.col("last")).alias("to_line_no"),
        F.when(passes_header_check, target_table)
        .otherwise(F.raise_error(error_message))
        .alias("target_table"),
    )
    return join_lookup(lines_df, checkpoint(offsets_df), _SPLIT_KEYS).select(
        (F.col("serial") + F.col("to_line_id")).alias("line_id"),
        "target_table",
        "file_name",
        (F.col("serial") + F.col("to_line_no")).alias("line_no"),
        "line_text",
    )
