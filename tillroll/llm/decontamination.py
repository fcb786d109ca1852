"""Detect benchmark passages in training text using spaced seeds, allowing for word substitutions.

A seed is a hash of the words selected by a mask that skips some positions. Document seeds are
joined to benchmark item seeds, and each candidate match is verified word by word at its alignment
offset. Comparisons ignore case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    batch_to_columns,
    groups,
    group_values_by_row,
    map_texts,
    to_list_array,
)
from tillroll.llm.bounded import broadcast_if_small
from tillroll.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_with_doc_key,
    get_doc_key,
    anti_join_docs,
)
from tillroll.llm.lookups import BloomFilter, build_bloom_filter
from tillroll.llm.words import NormalizedWords, index_range, sliding_ngram_hashes
from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import with_column_no_inline
from tillroll.session import checkpoint, checkpoint_measuring

_SEEDS_SCHEMA = "seeds array<bigint>, seed_places array<int>"
_MIN_STRIDE = 512


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    In ``masks``, 1 marks a hashed word and 0 a skipped word. The mask set must be lossless: for any
    substitution positions, at least one mask must fit in the window and skip all of them.
    """

    window: int = 14
    substitutions: int = 3
    masks: tuple[str, ...] = ("1110111", "1011111", "11100001011", "10110010011")

    def __post_init__(self) -> None:
        if not all(mask[0] == mask[-1] == "1" for mask in self.masks):
            raise ValueError("Masks must begin and end with 1.")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"No mask finds an overlap with substitutions at {mismatches}."
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


DEFAULT_RULE = OverlapRule()


def _compute_seeds(
    words: NormalizedWords, rule: OverlapRule, bloom_filter: BloomFilter | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's seeds and starting word indices, optionally filtered by ``bloom_filter``."""

    def iter_seeds_by_mask() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offsets in rule.offsets:
            keys = sliding_ngram_hashes(words.keys, offsets)
            starts = (
                np.flatnonzero(bloom_filter.may_hold(keys))
                if bloom_filter
                else np.arange(len(keys))
            )
            starts = words.within_one_text(starts, offsets[-1] + 1)
            yield keys[starts], starts

    keys, starts = zip(*iter_seeds_by_mask())
    return np.concatenate(keys), np.concatenate(starts)


def _index_benchmark_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Deduplicate benchmark items by text and compute their word hashes and seeds."""

    def index_batch(batch: pa.RecordBatch) -> dict:
        words = NormalizedWords(batch["text"])
        keys, starts = _compute_seeds(words, rule)
        rows = words.rows[starts]
        return batch_to_columns(batch) | {
            "item_words": to_list_array(words.keys, words.bounds),
            "seeds": group_values_by_row(keys, rows, len(batch)),
            "seed_places": group_values_by_row(
                starts - words.bounds[rows], rows, len(batch)
            ),
        }

    texts = benchmark.groupBy("text").agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    schema = f"item bigint, item_id bigint, item_words array<bigint>, {_SEEDS_SCHEMA}"
    return map_texts(texts.withColumn("item", F.xxhash64("text")), index_batch, schema)


def _find_candidate_passages(
    docs: DataFrame, rule: OverlapRule, bloom_filter: BloomFilter, context_size: int
) -> DataFrame:
    """Extract seeds that pass ``bloom_filter``, with ``context_size`` words on either side.

    Long runs of seeds are split into several passages, so a match never carries a whole document.
    """
    stride = max(context_size, _MIN_STRIDE)

    def extract_passages(batch: pa.RecordBatch) -> Iterator[dict]:
        words = NormalizedWords(batch["text"])
        keys, starts = _compute_seeds(words, rule, bloom_filter)
        for row, seed_indices in groups(words.rows[starts]):
            spans = words.spans_of(row).astype(np.int32)
            positions = starts[seed_indices] - words.bounds[row]
            for _, chunk_indices in groups(positions // stride):
                passage_start = max(positions[chunk_indices].min() - context_size, 0)
                passage_slice = slice(
                    passage_start, positions[chunk_indices].max() + context_size
                )
                yield get_doc_key(batch, row) | {
                    "seeds": keys[seed_indices[chunk_indices]],
                    "seed_places": (positions[chunk_indices] - passage_start).astype(
                        np.int32
                    ),
                    "words": words.keys_of(row)[passage_slice],
                    "starts": spans[passage_slice, 0],
                    "ends": spans[passage_slice, 1],
                }

    schema = "words array<bigint>, starts array<int>, ends array<int>"
    return map_texts(
        select_with_doc_key(docs),
        extract_passages,
        f"{DOC_KEY_SCHEMA}, {_SEEDS_SCHEMA}, {schema}",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item (``item_id``, ``text``).

    Each row has the document key, ``item_id``, the span's ``start`` and ``end`` as zero-based code
    point offsets, its ``matched_words`` and ``substitutions`` counts, and ``item_coverage``, the
    fraction of the item's words that match. There are no false negatives. An item with too few
    words for the rule must match in full; null items and items shorter than every mask never
    match. Items with identical text are reported under their lowest ID, and duplicate documents
    are reported once. Only passages that share a seed with the benchmark are shuffled.
    """

    def explode_seeds(df: DataFrame, id_col: str, position_col: str) -> DataFrame:
        return df.select(id_col, F.inline(F.arrays_zip("seeds", "seed_places"))).toDF(
            id_col, "key", position_col
        )

    max_item_length = F.coalesce(F.max(F.size("item_words")), F.lit(0))
    items, metrics = checkpoint_measuring(
        _index_benchmark_items(benchmark, rule), longest=max_item_length
    )
    item_seeds = explode_seeds(items, "item", "item_place")
    passages = _find_candidate_passages(
        docs, rule, build_bloom_filter(item_seeds, bits_per_key=512), metrics["longest"]
    )
    passages = checkpoint(
        passages.withColumn("suspect", F.monotonically_increasing_id())
    )

    seed_hits = (
        explode_seeds(passages, "suspect", "place")
        .join(broadcast_if_small(item_seeds), "key")
        .select(
            "suspect", "item", (F.col("place") - F.col("item_place")).alias("offset")
        )
        .distinct()
    )
    item_words = broadcast_if_small(
        items.drop("seeds", "seed_places"), F.size("item_words") + 1
    )
    candidate_pairs = seed_hits.join(item_words, "item").join(
        passages.drop("seeds", "seed_places"), "suspect"
    )
    return _verify_candidates(candidate_pairs, rule).distinct()


def _verify_candidates(candidate_pairs: DataFrame, rule: OverlapRule) -> DataFrame:
    """Align each item with its passage at ``offset`` and return the spans that satisfy ``rule``."""

    def words_match(position):
        return F.get("words", F.col("offset") + position) == F.get(
            "item_words", position
        )

    def starts_valid_window(index):
        return (
            F.get("matches", index + min_matches - 1) - F.get("matches", index)
            < rule.window
        )

    min_matches = F.least(F.size("item_words"), F.lit(rule.window - rule.substitutions))
    with_matches = with_column_no_inline(
        candidate_pairs,
        "matches",
        F.filter(index_range(F.size("item_words")), words_match),
    )
    window_starts = F.filter(
        index_range(F.size("matches") - min_matches + 1), starts_valid_window
    )
    verified = with_column_no_inline(with_matches, "openers", window_starts).filter(
        F.size("openers") > 0
    )

    first_match = F.array_min("openers")
    last_match = F.array_max("openers") + min_matches - 1
    first_pos, last_pos = (
        F.col("offset") + F.get("matches", m) for m in (first_match, last_match)
    )
    match_count = last_match - first_match + 1
    return verified.select(
        *DOC_KEY_COLUMNS,
        "item_id",
        F.get("starts", first_pos).alias("start"),
        F.get("ends", last_pos).alias("end"),
        match_count.alias("matched_words"),
        (last_pos - first_pos + 1 - match_count).alias("substitutions"),
        (match_count / F.size("item_words")).alias("item_coverage"),
    )


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and overlap metrics for each input row.

    The metrics are ``n_overlaps``, total ``matched_words`` and maximum ``item_coverage``. They are
    aggregated by ``doc_id``, so rows with the same ID, including null, get the same values.
    """
    summary = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_overlaps"),
            F.sum("matched_words").alias("matched_words"),
            F.max("item_coverage").alias("item_coverage"),
        )
    )
    metric_cols = summary.columns[1:]
    report = join_lookup(
        select_with_doc_key(docs).select("doc_id"), summary, ["doc_id"], "left"
    )
    contaminated = F.col("n_overlaps").isNotNull().alias("contaminated")
    return report.select("doc_id", contaminated, *metric_cols).fillna(0, metric_cols)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop documents that overlap the benchmark; see :func:`find_overlaps`."""
    return anti_join_docs(
        docs, find_overlaps(docs, benchmark, rule).select(*DOC_KEY_COLUMNS).distinct()
    )
