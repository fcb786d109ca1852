"""Test word hashing and sharded operations that shuffle records packed into arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tests.llm.corpus import EDGE_CASE_ROWS, words_of
from tillroll.llm.batches import map_unchecked_texts, sanitize_utf8
from tillroll.llm.lookups import build_bloom_filter, build_large_bloom_filter
from tillroll.llm.shards import Shards
from tillroll.llm.words import tokenize_and_hash
from tillroll.session import checkpoint_partitions, release


def test_word_hashes_are_equal_iff_words_are_equal():
    # Synthetic words that differ only in length, in one byte or in the order of their chunks.
    similar_words = [
        "a" * size + suffix for size in range(1, 27) for suffix in ("", "b", "\x00")
    ]
    similar_words += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    texts = (
        [row[1] or "" for row in EDGE_CASE_ROWS]
        + similar_words
        + ["\t".join(similar_words)]
    )
    hashes, offsets = tokenize_and_hash(pa.array(["left out", *texts])[1:])
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_sanitize_utf8_matches_spark_make_valid_utf8(spark):
    # Synthetic texts with intentionally invalid UTF-8.
    alphabet = np.frombuffer(
        bytes.fromhex("2061808f909fa0bfc0c2e0e1edeff0f1f4f5ff"), np.uint8
    )
    corrupted_rows = [
        (text.tobytes(),)
        for text in np.random.default_rng(0).choice(alphabet, (2_000, 6))
    ]
    df = spark.createDataFrame(corrupted_rows, "text binary").selectExpr(
        "string(text) AS text"
    )
    sanitized_df = map_unchecked_texts(
        df, lambda batch: {"text": sanitize_utf8(batch["text"])}, "text string"
    )
    assert (
        sanitized_df.collect()
        == df.selectExpr("make_valid_utf8(text) AS text").collect()
    )


def test_sharded_join_matches_records_to_summed_lookup_values(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    shards = Shards(3)
    lookup_df = spark.range(0, 40, 1, 4).selectExpr(
        "id % 10 - 5 AS key", "double(id) AS weight"
    )
    probe_df = spark.range(0, 60, 1, 2).selectExpr("id % 20 - 5 AS key", "id")
    joined_df = shards.join(
        shards.pack(probe_df), shards.pack(lookup_df), dict, "id bigint, weight double"
    )
    expected = [(i, 4 * (i % 20) + 60) for i in range(60) if i % 20 < 10]
    assert sorted(map(tuple, joined_df.collect())) == expected


def test_sharded_bloom_filter_matches_unsharded(spark):
    keys_df = spark.range(10_000).selectExpr("xxhash64(id) AS key")
    sharded_filter = build_large_bloom_filter(keys_df, 160_000, Shards(3))
    assert np.array_equal(
        sharded_filter.blocks, build_bloom_filter(keys_df, bits_per_key=16).blocks
    )


def test_checkpoint_partitions_can_be_empty_and_released_independently(spark):
    even_df, odd_df, empty_df = checkpoint_partitions(
        spark.range(5).selectExpr("id", "id % 2 AS part"), "part", 3
    )
    assert sorted(row.id for row in even_df.collect()) == [0, 2, 4]
    release(even_df)
    assert (
        sorted(row.id for row in odd_df.collect()) == [1, 3] and empty_df.count() == 0
    )
