"""Run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    chat,
    decontamination,
    hidden_markov,
    language_id,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    secret_examples,
    secret_scan,
    simhash,
)

SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality and not labelled toxic."""
    labels = read(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in fold 2, which is held out of training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every license text or notice in the documents, with its coverage and span."""
    return licenses.scan_licenses(read(spark, data_dir, "documents")).drop("text_hash")


def hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under an HMM trained on six of seven folds."""
    docs = read(spark, data_dir, "documents")
    scores = hidden_markov.score(
        docs, hidden_markov.train(docs.filter(~is_held_out(7)))
    )
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select("doc_id", is_held_out(7).alias("held_out"), *metric_columns)


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its group's thresholds."""
    results = quality_rules.evaluate_rules(read(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how much each document overlaps the benchmark."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.summarize_contamination(docs, benchmark)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it passes."""
    docs = read(spark, data_dir, "documents")
    return quality_classifier.classify(docs, get_trusted_doc_ids(spark, data_dir)).drop(
        "text_hash"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix."""
    docs = read(spark, data_dir, "documents")
    usage = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def build_chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training text with a loss mask."""
    return chat.format_conversations(read(spark, data_dir, "conversations"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate credentials in the documents and classify each as a secret or not."""
    docs = read(spark, data_dir, "documents")
    model = secret_scan.train(secret_examples.generate_synthetic_findings(docs))
    return secret_scan.scan(docs, model, path="source").drop("text_hash")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component."""
    docs = read(spark, data_dir, "documents")
    components = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return components.select(
        "doc_id", fingerprint_hex, "component_id", "component_size", "kept"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read(spark, data_dir, "documents")
    predictions = language_id.identify_language(
        docs, language_id.train(docs.filter(~is_held_out(4)))
    )
    return predictions.select(
        "doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score"
    )
