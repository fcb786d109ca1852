"""Streaming ingestion of CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import SHOP_TABLES
from tillroll.session import run_concurrently
from tillroll.sources.csv_lines import (
    BAD_VALUE,
    MALFORMED,
    NULL_KEY,
    validate_lines,
    to_quarantine_records,
    parse_typed_rows,
)
from tillroll.streaming.job import StreamJob

_FILE_KEYS = ("target_table", "file_name")
_ERROR_TYPES = (MALFORMED, BAD_VALUE, NULL_KEY)
_COUNT_COLUMNS = ("data_lines", "accepted", *_ERROR_TYPES)


def ingest_csv_lines(job: StreamJob) -> DataFrame:
    """Append valid lines to ``staging/<table>``, quarantine the rest, and return per-file counts.

    Each micro-batch is validated once and written to the ``batch=<id>`` partition of each output
    table. Committed partitions are never rewritten, so a restart neither loses nor duplicates
    rows. Key checks across lines are left to the batch load.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(F.isnull("defect"))
        output_dfs = {
            **{
                f"staging/{name}": parse_typed_rows(valid_df, name)
                for name in SHOP_TABLES
            },
            "quarantine": to_quarantine_records(batch_df.filter(F.isnotnull("defect"))),
            "file_accounts": _summarize_ingestion_by_file(batch_df),
        }
        run_concurrently(
            job.spark,
            lambda name: job.append_batch(name, output_dfs[name], batch_id),
            output_dfs,
        )

    validated_df = validate_lines(job.stream("csv_lines"))
    job.for_each_batch(validated_df, write_batch)
    batch_counts_df = job.appended(
        "file_accounts", _summarize_ingestion_by_file(validated_df).schema
    )
    return batch_counts_df.groupBy(*_FILE_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _summarize_ingestion_by_file(validated_df: DataFrame) -> DataFrame:
    return validated_df.groupBy(*_FILE_KEYS).agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.isnull("defect")).alias("accepted"),
        *(
            F.count_if(F.col("defect") == error_type).alias(error_type)
            for error_type in _ERROR_TYPES
        ),
    )
