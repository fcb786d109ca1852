"""Tests for shared operator utilities: tokenization, hashing, sampling, filters and sketches."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import words_of
from tests.support import get_executed_plan, collect_rows
from tillroll.llm import quantiles
from tillroll.llm.batches import map_texts, slice_by_cost
from tillroll.llm.bounded import broadcast_if_small, lottery, select_within_budget
from tillroll.llm.lookups import build_bloom_filter
from tillroll.llm.words import (
    NormalizedWords,
    EncodedWords,
    hash_words,
    ngram_hash,
    extract_substrings,
    sliding_ngram_hashes,
)

TEXTS = st.lists(st.text(" \t\n\x0b\x1c aAé😊.#7", max_size=12), min_size=1, max_size=5)


@given(TEXTS)
@search_settings(database=None, deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = EncodedWords(pa.array(["cut off", *texts])[1:])
    decoded = words.spellings.take(words.codes).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [*map(words_of, texts)]


@given(TEXTS)
@search_settings(database=None, deadline=None)
def test_spans_cover_words_with_alphanumeric_characters(texts):
    words = NormalizedWords(pa.array(texts))
    for row_index, text in enumerate(texts):
        expected = [word for word in words_of(text) if any(map(str.isalnum, word))]
        assert [text[start:end] for start, end in words.spans_of(row_index)] == expected


def test_python_and_spark_ngram_hashes_match(spark):
    words = ["a", "é😊", "a longer word than thirty-two bytes"]
    hashes_df = spark.range(1).select(
        *(F.xxhash64(F.lit(word)).alias(name) for word, name in zip(words, "xyz"))
    )
    python_hashes = sliding_ngram_hashes(hash_words(pa.array(words)), range(3))
    assert collect_rows(hashes_df.select(ngram_hash("xyz"))) == [tuple(python_hashes)]


def test_substrings_use_code_point_offsets_across_blocks(spark):
    text = "a😊é\n" * 700
    spans = [(0, 0), (0, 1_024), (1_023, 1_025), (1_024, 2_800), (2_800, 2_800)]
    starts, ends = (F.lit(list(offsets)) for offsets in zip(*spans))
    [(substrings,)] = collect_rows(
        spark.range(1).select(extract_substrings(F.lit(text), starts, ends))
    )
    assert substrings == [text[start:end] for start, end in spans]


def test_slices_cover_all_rows_and_split_after_high_cost_row():
    assert slice_by_cost(np.array([1, 1, 50, 0, 4, 4, 4]), 10) == [
        slice(0, 3),
        slice(3, 6),
        slice(6, 7),
    ]
    assert slice_by_cost(np.array([], int), 10) == []


def test_map_texts_decodes_invalid_utf8_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    assert collect_rows(
        map_texts(invalid_df, lambda batch: {"text": batch["text"]}, "text string")
    ) == [("a�b",)]


def test_sample_nearly_fills_budget_without_exceeding_it(spark):
    df = spark.range(20_000).withColumn("cost", F.col("id") % 10)
    sample = select_within_budget(df, lottery("id"), 9_000, F.col("cost"))
    repartitioned_sample = select_within_budget(
        df.repartition(5), lottery("id"), 9_000, F.col("cost")
    )
    assert 8_500 < sum(cost for _, cost in collect_rows(sample)) <= 9_000
    assert sorted(collect_rows(sample)) == sorted(collect_rows(repartitioned_sample))
    assert select_within_budget(df, lottery("id"), 20_000).count() == 20_000


@pytest.mark.parametrize("limit, is_broadcast", [(100, True), (99, False)])
def test_broadcasts_only_within_row_limit(spark, settings, limit, is_broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined = spark.range(500).join(
        broadcast_if_small(spark.range(100), limit=limit), "id"
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined)) == is_broadcast


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 60_000)
    bloom_filter = build_bloom_filter(
        spark.createDataFrame(pa.table({"key": keys[:10_000]})), bits_per_key=16
    )
    assert bloom_filter.may_hold(keys[:10_000]).all()
    assert bloom_filter.may_hold(keys[10_000:]).mean() < 0.01


def test_merged_sketches_are_within_one_percent_of_exact_quantiles(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 4) for _ in range(2_000)]
    rows = [(i % 7, value) for i, value in enumerate([*values, None])]
    sketches = quantiles.build_sketch(
        spark.createDataFrame(rows, "g int, v double"), ["g"], "v"
    )
    ranks = {"low": 0.1, "median": 0.5, "high": 0.99, "most": 1.0}
    count, *estimates = quantiles.compute_quantiles(sketches, [], **ranks).first()
    assert count == len(values)
    for rank, estimate in zip(ranks.values(), estimates):
        exact = sorted(values)[math.ceil(rank * count) - 1]
        assert exact <= estimate <= exact * 1.0101
