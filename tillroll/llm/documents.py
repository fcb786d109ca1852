"""Document keys and join helpers for filtering documents against a report."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bounded import broadcast_if_small

DOC_KEY_COLUMNS = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def select_with_doc_key(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the document key, ``text`` (with nulls as empty strings) and ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key_cols = F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias(
        "text_hash"
    )
    return docs.select(*key_cols, text.alias("text"), *extra_cols)


def get_doc_key(batch: pa.RecordBatch, row_index: int) -> dict:
    """Return the document key of one row in a batch."""
    return {name: batch[name][row_index].as_py() for name in DOC_KEY_COLUMNS}


def doc_join_condition(report: DataFrame, docs: DataFrame) -> Column:
    """Build a null-safe condition that joins ``report`` to ``docs`` on the document key."""
    text_hash = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    return docs["doc_id"].eqNullSafe(report["doc_id"]) & (
        text_hash == report["text_hash"]
    )


def semi_join_docs(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Keep documents listed in ``report``. Shuffles text only if the keys exceed the broadcast limit."""
    report_keys = broadcast_if_small(report.select(*DOC_KEY_COLUMNS))
    return docs.join(report_keys, doc_join_condition(report_keys, docs), "left_semi")


def anti_join_docs(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Drop documents listed in ``report``. Shuffles text only if the keys exceed the broadcast limit."""
    report_keys = broadcast_if_small(report.select(*DOC_KEY_COLUMNS))
    return docs.join(report_keys, doc_join_condition(report_keys, docs), "left_anti")
