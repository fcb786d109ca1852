"""Test Kneser-Ney scores against a reference implementation and the classifier on held-out text."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillroll.llm import kneser_ney, quality_classifier


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [("start",)] * (order - 1)
    for word in words_of(text):
        tokens.append((word, tokens[-1][1] + 1 if tokens[-1][:-1] == (word,) else 0))
    tokens.append(("end",))
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def build_reference_model(texts: list[str], order: int):
    """Return a function computing P(last token | preceding tokens), and the vocabulary."""
    counts = {order: Counter(gram for text in texts for gram in ngrams(text, order))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])
    discounts_by_order = {}
    counts_by_context = defaultdict(list)
    for length, grams in counts.items():
        counts_of_counts = Counter(grams.values())
        discounts_by_order[length] = (
            0,
            *kneser_ney.estimate_discounts(
                *(counts_of_counts[n] for n in (1, 2, 3, 4))
            ),
        )
        for gram, count in grams.items():
            counts_by_context[gram[:-1]].append(count)

    @cache
    def probability(gram: tuple) -> float:
        lower_order_prob = (
            probability(gram[1:]) if len(gram) > 1 else 1 / (len(counts[1]) + 1)
        )
        context_counts = counts_by_context[gram[:-1]]
        count = counts[len(gram)][gram]
        discounts = discounts_by_order[len(gram)]
        if not context_counts:
            return lower_order_prob
        backoff_mass = sum(discounts[min(n, 3)] for n in context_counts)
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(context_counts)

    return probability, [token for (token,) in counts[1]]


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(100, 50, 20, 10) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.estimate_discounts(9, 0, 0, 0) == kneser_ney.FALLBACK_DISCOUNTS
    assert kneser_ney.estimate_discounts(100, 1, 90, 1) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order, hot_ngrams", [(2, 0), (3, 50), (4, 10**6)])
def test_scores_match_the_recursion_wherever_ngrams_are_looked_up(
    spark, order, hot_ngrams
):
    training_rows = [(i, generate_text(i, 120)) for i in range(30)] + EDGE_CASE_ROWS[:8]
    eval_rows = [
        *training_rows[:3],
        *((i, generate_text(i, 80)) for i in range(50, 60)),
        (70, "ka " * 9),
    ]
    probability, vocabulary = build_reference_model(
        [row[1] for row in training_rows], order
    )
    context = ngrams(training_rows[0][1], order)[5][:-1]
    assert sum(
        probability((*context, token)) for token in [*vocabulary, "?"]
    ) == pytest.approx(1)

    model = kneser_ney.train(
        with_conflicting_columns(documents(spark, training_rows)), order
    )
    docs_df = with_conflicting_columns(documents(spark, eval_rows + EDGE_CASE_ROWS))
    results = by_id(kneser_ney.compute_perplexities(docs_df, model, hot_ngrams))
    for doc_id, text, *_ in eval_rows + EDGE_CASE_ROWS:
        log_probs = [math.log10(probability(gram)) for gram in ngrams(text, order)]
        assert results[doc_id]["score"] == pytest.approx(sum(log_probs))
        assert results[doc_id]["perplexity"] == pytest.approx(
            10 ** (-sum(log_probs) / len(log_probs))
        )


def test_scores_match_reference_with_multi_pass_lookup(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "NGRAMS_PER_PASS", 100)
    test_scores_match_the_recursion_wherever_ngrams_are_looked_up(spark, 3, 50)


def test_large_model_training_and_scoring_use_bounded_scratch_space(spark, monkeypatch):
    output_dirs = []
    disk_usage = []
    original_parquet = DataFrameWriter.parquet

    def write_and_measure(writer, path):
        original_parquet(writer, path)
        output_dirs.append(Path(urlparse(path).path))
        disk_usage.append(
            sum(
                file.stat().st_size
                for output_dir in output_dirs
                for file in output_dir.rglob("*.parquet")
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    monkeypatch.setattr(kneser_ney, "NGRAMS_PER_PASS", 150_000)
    texts = [generate_text(i, 1_000) for i in range(300)]
    docs_df = documents(spark, enumerate(texts))
    results = by_id(
        kneser_ney.compute_perplexities(
            docs_df, kneser_ney.train(docs_df), hot_ngrams=100
        )
    )
    assert max(disk_usage) / 300_000 < 35, "bytes per word"

    probability, _ = build_reference_model(texts, 3)
    log_probs = [math.log10(probability(gram)) for gram in ngrams(texts[-1], 3)]
    assert len(results) == 300 and results[299]["score"] == pytest.approx(
        sum(log_probs), rel=1e-12
    )


def make_doc_ids_df(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def test_rejects_corrupted_text_using_per_language_thresholds(spark):
    languages = ["north", "north", "north", "south"]
    clean_rows = [
        (i, generate_text(i, 150, languages[i % 4]), languages[i % 4])
        for i in range(240)
    ]
    clean_rows += [(250, "karimotusen ka valkorhuni tusenvalkor")]
    untrusted_language_rows = [
        (i, generate_text(i, 150, "east"), "east") for i in range(300, 305)
    ]
    # Deliberately corrupted texts.
    corrupted_rows = [
        (400, generate_text(400, 150).upper()),
        (401, generate_text(401, 150, "south").replace(" ", "$$$ "), "south"),
        (
            402,
            " ".join(
                " ".join([word] * 15) for word in words_of(generate_text(402, 10))
            ),
        ),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            clean_rows + untrusted_language_rows + corrupted_rows + EDGE_CASE_ROWS,
        )
    )
    results = quality_classifier.classify(
        docs_df, make_doc_ids_df(spark, [*range(160), 7, None, 900, 906])
    )
    assert results.count() == docs_df.count()

    results = by_id(results)
    assert all(
        results[row[0]]["kept"]
        for row in clean_rows + untrusted_language_rows + EDGE_CASE_ROWS[5:10]
    )
    assert not any(results[doc_id]["kept"] for doc_id in (400, 401, 402, 900, 901, 902))
    assert results[0]["max_perplexity"] < results[3]["max_perplexity"]


def test_keeps_all_nonempty_documents_when_trusted_set_is_empty(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    assert list(
        by_id(
            quality_classifier.filter_by_perplexity(docs_df, make_doc_ids_df(spark, []))
        )
    ) == [1]


def test_trains_on_entire_fold_regardless_of_text_size(spark):
    # Pad synthetic texts with spaces so they are long but their n-grams are cheap to count.
    texts = {doc_id: generate_text(doc_id, 30) for doc_id in range(40)}
    docs_df = documents(spark, list(texts.items())).withColumn(
        "text", F.rpad("text", 600_000, " ")
    )
    training_fold = by_id(
        docs_df.filter(F.xxhash64(F.xxhash64("text")) % 2 == 0).select("doc_id")
    )
    assert 10 < len(training_fold) < len(texts)
    probability, _ = build_reference_model(
        [texts[doc_id] for doc_id in training_fold], 3
    )

    results = by_id(quality_classifier.classify(docs_df, make_doc_ids_df(spark, texts)))
    for doc_id, text in texts.items():
        log_probs = [math.log10(probability(gram)) for gram in ngrams(text, 3)]
        assert results[doc_id]["perplexity"] == pytest.approx(
            10 ** (-sum(log_probs) / len(log_probs))
        )
