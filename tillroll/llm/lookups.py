"""Helpers for joining each text's keys to a lookup table that may be too large to broadcast."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shards import EntryBatch, Shards
from tillroll.session import checkpoint

MAX_FILTER_BLOCKS = 2**21
_BIT_FIELDS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter that lets a task drop keys absent from a table before the shuffle.

    A key's low bits select a 64-bit block, and five fields of its high bits select bits within it.
    """

    blocks: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test keys for membership. False positives are possible, but false negatives are not."""
        blocks = self.blocks[keys & (len(self.blocks) - 1)]
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _BIT_FIELDS:
            all_bits_set &= blocks >> ((keys >> shift) & 63)
        return all_bits_set.astype(bool)


class KeyIndex:
    """An in-memory index over a bounded set of distinct keys, for lookups within a task."""

    def __init__(self, keys: np.ndarray):
        self._index = pd.Index(keys)

    @cached_property
    def _taken(self) -> np.ndarray:
        occupied = np.zeros(8 << len(self._index).bit_length(), bool)
        occupied[self._index.to_numpy() & (len(occupied) - 1)] = True
        return occupied

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Quickly test membership by low bits only, with false positives but no false negatives."""
        return self._taken.take(keys & (len(self._taken) - 1))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the index, or -1 if it is missing."""
        return self._index.get_indexer(keys)


def build_bloom_filter(df: DataFrame, bits_per_key: int) -> BloomFilter:
    """Build a Bloom filter on the ``key`` column. At the 16 MB cap, false positives increase."""
    n_blocks = _get_block_count(df.count() * bits_per_key)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_FIELDS
    )
    block_id = F.col("key").bitwiseAND(n_blocks - 1).alias("block")
    return _collect_bloom_filter(
        df.groupBy(block_id).agg(F.bit_or(F.expr(mask_expr)).alias("bits")), n_blocks
    )


def build_large_bloom_filter(df: DataFrame, n_bits: int, shards: Shards) -> BloomFilter:
    """Build a Bloom filter with approximately ``n_bits`` bits in total.

    Faster than :func:`build_bloom_filter` for millions of keys.
    """
    n_blocks = _get_block_count(n_bits)

    def build_blocks(entries: EntryBatch) -> dict:
        keys = entries["key"]
        codes, block_ids = pd.factorize(keys & (n_blocks - 1))
        key_masks = np.bitwise_or.reduce(
            [1 << (keys >> shift & 63) for shift in _BIT_FIELDS]
        )
        block_masks = np.zeros(len(block_ids), np.int64)
        np.bitwise_or.at(block_masks, codes, key_masks)
        return {"block": block_ids, "bits": block_masks}

    keys_by_block = shards.pack(df.select("key"), mask=n_blocks - 1)
    return _collect_bloom_filter(
        shards.gather(keys_by_block, build_blocks, "block bigint, bits bigint"),
        n_blocks,
    )


def _get_block_count(n_bits: int) -> int:
    return min(1 << (max(n_bits // 64, 1) - 1).bit_length(), MAX_FILTER_BLOCKS)


def _collect_bloom_filter(blocks_df: DataFrame, n_blocks: int) -> BloomFilter:
    collected = blocks_df.toArrow()
    blocks = np.zeros(n_blocks, np.int64)
    blocks[collected["block"].to_numpy()] = collected["bits"].to_numpy()
    return BloomFilter(blocks)


def with_joined_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each row's ``keys`` array to a table of ``key`` and ``weight``, partitioned by key.

    The array is replaced by ``joined_keys``, the number of matched keys, and ``joined_weight``, the
    sum of their weights. The lookup shuffles only a row ID and a key. Callers resolve hot keys
    beforehand to avoid skew.
    """
    checkpointed = checkpoint(df.withColumn("row", F.monotonically_increasing_id()))
    match_totals = (
        checkpointed.select("row", F.explode("keys").alias("key"))
        .join(weights, "key")
        .groupBy("row")
        .agg(F.count("*").alias("joined_keys"), F.sum("weight").alias("joined_weight"))
    )
    joined = checkpointed.drop("keys").join(match_totals, "row", "left").drop("row")
    return joined.fillna(0, ["joined_keys", "joined_weight"])
