"""Build a training mix from raw documents in five stages, each checkpointed as a Parquet table.

    spark-submit corpus_pipeline.py <data folder> <output folder>

The data folder contains ``documents``, ``labels`` and ``benchmark``. Restarting an interrupted run
with the same folders and unchanged input resumes after the last completed stage.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    mixing,
    quality_classifier,
    secret_examples,
    secret_scan,
    simhash,
)
from tillroll.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    read,
    get_trusted_doc_ids,
)
from tillroll.session import build_session, scratch_tables
from tillroll.sinks.runs import Run


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is too high for their language, and those without words."""
    return quality_classifier.filter_by_perplexity(
        docs, get_trusted_doc_ids(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ID in each group."""
    return simhash.deduplicate(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept, including null texts."""
    model = secret_scan.train(secret_examples.generate_synthetic_findings(docs))
    redacted = secret_scan.redact(docs, secret_scan.scan(docs, model, path="source"))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order, upsample and downsample documents to match the source weights.

    Adds ``epoch`` and ``position`` columns. Documents without words are dropped.
    """
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the training mix."""
    docs = read(spark, sf_dir, "documents")
    input_paths = [
        f"{sf_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")
    ]
    with Run.start(
        spark, output_dir, input_paths if output_dir else ()
    ) as pipeline_run:
        for name, stage in STAGES:
            with scratch_tables():
                docs = pipeline_run.save(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
