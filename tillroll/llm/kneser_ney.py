"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998) as a sharded table.

A token's log probability is the unknown-word log probability, plus the backoff weight of each known
context, plus each known n-gram's gain over backing off. Both terms are combined into one weight per
n-gram, so scoring a text is an inner join on its n-grams followed by a sum.

Tokens are words with case and punctuation preserved, plus one end token. A model cannot see runs
longer than its order, so each consecutive repeat of a word gets a distinct token: "very very" can
be learned, while a word repeated forty times still gets a suitably low probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    batch_to_columns,
    map_unchecked_texts,
    offsets_to_row_indices,
    places,
    reuse_freed_memory,
    sanitize_utf8,
)
from tillroll.llm.bounded import select_within_budget
from tillroll.llm.documents import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA, select_with_doc_key
from tillroll.llm.lookups import KeyIndex, build_large_bloom_filter
from tillroll.llm.shards import (
    EntryBatch,
    Shards,
    map_entries,
    packed_schema,
    select_entries,
    summed,
)
from tillroll.llm.words import hash_words, tokenize_and_hash
from tillroll.operators.joins import join_lookup
from tillroll.operators.rows import union_all
from tillroll.session import (
    checkpoint,
    checkpoint_measuring,
    checkpoint_partitions,
    release,
    get_shuffle_partitions,
)

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Large models are trained and queried one partition at a time. Each pass rescans the texts to save
# disk space. The number of passes is capped so that the work stays linear in the input size.
NGRAMS_PER_PASS = 2_000_000
MAX_PASSES = 6
# Rough estimate, used only to size passes and shards.
_BYTES_PER_TOKEN = 6
# Small enough for a batch's arrays to fit in one core's CPU cache.
_SCORED_BYTES_PER_BATCH = 2**19

# The cardinality of hashes and weights is too high for dictionary encoding.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#expected": "true",
}

_MODEL_SCHEMA = "key bigint, weight double, expected float"
_CONTEXTS_SCHEMA = packed_schema(key="bigint", total="double", freed="double")
_SMOOTHED_SCHEMA = packed_schema(
    key="bigint", probability="double", weight="double", expected="float"
)

# Words never contain spaces, so these special tokens cannot clash with a real word.
_START, _END, _AGAIN = hash_words(pa.array([" start", " end", " again"]))


@dataclass(frozen=True)
class NgramModel:
    """``ngrams`` holds each n-gram's ``key``, log10 ``weight`` and approximate count ``expected``.

    ``unknown`` is the log10 probability of an out-of-vocabulary word without context.
    """

    order: int
    ngrams: DataFrame
    unknown: float


def _tokenize_and_pad(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return token keys and text offsets, prefixing each text with ``order - 1`` start tokens."""
    reuse_freed_memory()
    keys, offsets = tokenize_and_hash(sanitize_utf8(texts))
    is_repeat = np.zeros(len(keys) + 1, bool)
    is_repeat[1:-1] = keys[1:] == keys[:-1]
    is_repeat[offsets] = False
    repeats = np.flatnonzero(is_repeat)
    run_offsets = np.append(
        np.flatnonzero(np.diff(repeats, prepend=-1) > 1), len(repeats)
    )
    keys[repeats] += (places(run_offsets) + 1) * _AGAIN
    pad_positions = np.column_stack(
        [offsets[:-1]] * (order - 1) + [offsets[1:]]
    ).ravel()
    pad_tokens = np.tile([_START] * (order - 1) + [_END], len(texts))
    return np.insert(keys, pad_positions, pad_tokens), offsets + order * np.arange(
        len(offsets)
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def train(corpus: DataFrame, order: int = 3) -> NgramModel:
    """Count every n-gram in the ``text`` column, without pruning, and smooth the counts.

    N-grams are partitioned by the last word of their context. This co-locates each n-gram with all
    others that share its context and with its suffixes, except unigrams, which all partitions
    share. Duplicate rows are each counted. A model trained on empty input assigns probability 1 to
    every text.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of at least 2.")
    texts, metrics = checkpoint_measuring(
        corpus.select("text"), size=F.sum(F.octet_length("text"))
    )
    n_tokens = (metrics["size"] or 0) // _BYTES_PER_TOKEN
    n_parts = _get_pass_count(n_tokens)
    shards = Shards.holding(corpus.sparkSession, 8 * (order + 1) * n_tokens // n_parts)

    def union_counts(length: int) -> DataFrame:
        return union_all(counts[length]).coalesce(shards.count)

    # The highest order uses raw counts; lower orders count distinct preceding words.
    counts = {
        order: [
            _count_ngrams(texts, order, shards, part, n_parts)
            for part in range(n_parts)
        ]
    }
    release(texts)
    for length in range(order - 1, 0, -1):
        higher_order = counts[length + 1] if length > 1 else [union_counts(2)]
        counts[length] = [
            _count_suffixes(ngrams, length, shards) for ngrams in higher_order
        ]
    discounts = {
        length: _compute_discount_table(union_counts(length)) for length in counts
    }

    # A context is itself an n-gram, partitioned differently from the n-grams that extend it.
    contexts = {
        length
        - 1: _compute_contexts_by_partition(
            union_counts(length), discounts[length], shards, n_parts
        )
        for length in range(3, order + 1)
    }
    unigrams, unknown_prob = _smooth_unigrams(counts[1][0], discounts[1], shards)
    model_parts = [
        _with_backoffs(
            unigrams, _compute_contexts(union_counts(2), discounts[2], shards), shards
        )
    ]
    release(*counts[1])

    # Checkpoint each step so that its inputs can be released before the next one starts.
    for part in range(n_parts):
        smoothed = [unigrams]
        for length in range(2, order + 1):
            ngrams, is_highest_order = counts[length][part], length == order
            higher_order = _interpolate_ngrams(
                ngrams, discounts[length], smoothed[-1], shards, is_highest_order
            )
            release(ngrams, *smoothed[1:])
            if is_highest_order:
                model_parts.append(higher_order)
            else:
                smoothed.append(higher_order)
                model_parts.append(
                    _with_backoffs(higher_order, contexts[length][part], shards)
                )
                release(contexts[length][part])
    release(unigrams)
    return NgramModel(order, union_all(model_parts), math.log10(unknown_prob))


def _get_pass_count(n_ngrams: int) -> int:
    return min(n_ngrams // NGRAMS_PER_PASS + 1, MAX_PASSES)


def _assign_partitions(words: np.ndarray, n_parts: int) -> np.ndarray:
    return (words >> 32).astype(np.uint32) % n_parts


def _counts_schema(length: int) -> str:
    return packed_schema(
        **{f"word_{position}": "bigint" for position in range(length)}, count="bigint"
    )


def _words(counts: EntryBatch) -> list[np.ndarray]:
    return [values for name, values in counts.items() if name != "count"]


def _keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """Compute n-gram keys from one array of word hashes per position."""
    return reduce(_extend_ngram_keys, words)


def _extend_ngram_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the key of each n-gram after appending one word."""
    bits = keys.view(np.uint64)
    extended = bits << 1
    extended |= bits >> 63
    extended ^= words.view(np.uint64)
    return extended.view(np.int64)


def _merge_counts(
    words: Sequence[np.ndarray], counts: np.ndarray | None = None
) -> EntryBatch:
    """Group by n-gram and sum the counts, which default to 1 per entry."""
    codes, unique_keys = pd.factorize(_keys(words))
    source_rows = np.empty(len(unique_keys), np.int64)
    source_rows[codes] = np.arange(len(codes))
    columns = {
        f"word_{position}": word[source_rows] for position, word in enumerate(words)
    }
    return columns | {"count": np.bincount(codes, counts).astype(np.int64)}


def _count_ngrams(
    texts: DataFrame, order: int, shards: Shards, part: int, n_parts: int
) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens, _ = _tokenize_and_pad(batch["text"], order)
        ends = np.flatnonzero(_assign_partitions(tokens[:-1], n_parts) == part) + 1
        ends = ends[tokens[ends] != _START]
        counts = _merge_counts([tokens[ends - lag] for lag in reversed(range(order))])
        return shards.deal(counts, _keys(_words(counts)))

    partial_counts = map_unchecked_texts(texts, count_batch, _counts_schema(order))
    return _aggregate_and_store_counts(partial_counts, order, shards)


def _count_suffixes(higher_order: DataFrame, length: int, shards: Shards) -> DataFrame:
    def count_batch(ngrams: EntryBatch) -> dict:
        counts = _merge_counts(_words(ngrams)[1:])
        return shards.deal(counts, _keys(_words(counts)))

    suffixes = map_entries(higher_order, count_batch, _counts_schema(length))
    return _aggregate_and_store_counts(suffixes, length, shards)


def _aggregate_and_store_counts(
    partial_counts: DataFrame, length: int, shards: Shards
) -> DataFrame:
    """Sum and checkpoint the per-batch counts, sorted by one word column for better compression."""

    def sum_counts(ngrams: EntryBatch) -> dict:
        counts = _merge_counts(_words(ngrams), ngrams["count"])
        counts = select_entries(counts, np.argsort(_words(counts)[max(length - 2, 0)]))
        return shards.deal(counts, _keys(_words(counts)))

    return checkpoint(
        shards.gather(partial_counts, sum_counts, _counts_schema(length)),
        _COMPACT_WRITE_OPTIONS,
    )


def _explode_counts(counts: DataFrame) -> DataFrame:
    return counts.select(F.explode("count").alias("count"))


def _compute_discount_table(counts: DataFrame) -> np.ndarray:
    """Return the discounts for counts of 0, 1, 2 and 3+."""
    counts_of_counts = (F.count_if(F.col("count") == count) for count in (1, 2, 3, 4))
    return np.array(
        [
            0.0,
            *estimate_discounts(
                *_explode_counts(counts).agg(*counts_of_counts).first()
            ),
        ]
    )


def _smooth_unigrams(
    counts: DataFrame, discounts: np.ndarray, shards: Shards
) -> tuple[DataFrame, float]:
    """Interpolate unigrams with a uniform distribution over the vocabulary plus one unknown word.

    Return the smoothed unigrams and the unknown word's probability.
    """
    discount = F.get(F.lit(discounts.tolist()), F.least("count", F.lit(3)).cast("int"))
    sums = _explode_counts(counts).agg(F.count("*"), F.sum("count"), F.sum(discount))
    vocab_size, total, total_discount = sums.first()
    unknown_prob = total_discount / total / (vocab_size + 1) if vocab_size else 1.0

    def smooth(words: EntryBatch) -> dict:
        return shards.deal(
            _smooth_counts(
                words["word_0"], words["count"], discounts, total, unknown_prob
            )
        )

    return (
        checkpoint(
            map_entries(counts, smooth, _SMOOTHED_SCHEMA), _COMPACT_WRITE_OPTIONS
        ),
        unknown_prob,
    )


def _sum_by_context(ngrams: EntryBatch, discounts: np.ndarray) -> EntryBatch:
    """Sum one batch's counts (``total``) and discounts (``freed``) by context."""
    sums = {
        "total": ngrams["count"],
        "freed": discounts.take(ngrams["count"], mode="clip"),
    }
    return summed({"key": _keys(_words(ngrams))} | sums)


def _drop_last_word(counts: DataFrame) -> DataFrame:
    return counts.drop(counts.drop("count").columns[-1])


def _compute_contexts(
    counts: DataFrame, discounts: np.ndarray, shards: Shards
) -> DataFrame:
    def aggregate_batch(ngrams: EntryBatch) -> dict:
        return shards.deal(_sum_by_context(ngrams, discounts))

    return map_entries(_drop_last_word(counts), aggregate_batch, _CONTEXTS_SCHEMA)


def _compute_contexts_by_partition(
    counts: DataFrame, discounts: np.ndarray, shards: Shards, n_parts: int
) -> list[DataFrame]:
    def aggregate_batch(ngrams: EntryBatch) -> dict:
        partition_ids = _assign_partitions(_words(ngrams)[-2], n_parts)
        batches = []
        for part in range(n_parts):
            sums = _sum_by_context(
                select_entries(ngrams, np.flatnonzero(partition_ids == part)), discounts
            )
            rows = shards.deal(sums)
            batches.append(
                pa.record_batch(rows | {"part": np.full_like(rows["shard"], part)})
            )
        return batch_to_columns(pa.concat_batches(batches))

    contexts = map_entries(
        _drop_last_word(counts), aggregate_batch, f"{_CONTEXTS_SCHEMA}, part int"
    )
    return checkpoint_partitions(contexts, "part", n_parts, _COMPACT_WRITE_OPTIONS)


def _interpolate_ngrams(
    counts: DataFrame,
    discounts: np.ndarray,
    lower_order: DataFrame,
    shards: Shards,
    is_highest_order: bool,
) -> DataFrame:
    """Join n-grams to their contexts and then their suffixes, and checkpoint the smoothed result.

    Highest-order n-grams are never a context or suffix, so they are written directly as model rows.
    """

    def key_by_context(ngrams: EntryBatch) -> dict:
        words = _words(ngrams)
        keys = {
            "key": _keys(words[:-1]),
            "suffix": _keys(words[1:]),
            "ngram": _keys(words),
        }
        return shards.deal(keys | {"count": ngrams["count"]})

    def key_by_suffix(ngrams: EntryBatch) -> dict:
        ngrams["key"] = ngrams.pop("suffix")
        return shards.deal(ngrams)

    def smooth(ngrams: EntryBatch) -> dict:
        backoff_prob = ngrams["freed"] / ngrams["total"] * ngrams["probability"]
        smoothed = _smooth_counts(
            ngrams["ngram"], ngrams["count"], discounts, ngrams["total"], backoff_prob
        )
        return smoothed if is_highest_order else shards.deal(smoothed)

    build_schema = partial(packed_schema, key="bigint", ngram="bigint", count="bigint")
    keyed = map_entries(counts, key_by_context, build_schema(suffix="bigint"))
    contexts = _compute_contexts(counts, discounts, shards)
    with_context = shards.join(
        keyed, contexts, key_by_suffix, build_schema(total="double", freed="double")
    )
    suffixes = lower_order.select("shard", "key", "probability")
    if is_highest_order:
        return _store_weights(
            shards.join(with_context, suffixes, smooth, _MODEL_SCHEMA)
        )
    return checkpoint(
        shards.join(with_context, suffixes, smooth, _SMOOTHED_SCHEMA),
        _COMPACT_WRITE_OPTIONS,
    )


def _with_backoffs(ngrams: DataFrame, contexts: DataFrame, shards: Shards) -> DataFrame:
    """Add to each n-gram's weight its backoff weight as a context of higher-order n-grams."""

    def add_backoff(terms: EntryBatch) -> dict:
        sums = summed(terms)
        total = sums["total"]
        backoff = np.divide(
            sums["freed"], total, out=np.ones(len(total)), where=total > 0
        )
        return {
            "key": sums["key"],
            "weight": sums["weight"] + np.log10(backoff),
            "expected": np.maximum(sums["expected"], total).astype(np.float32),
        }

    terms = ngrams.drop("probability").unionByName(contexts, allowMissingColumns=True)
    return _store_weights(shards.gather(terms, add_backoff, _MODEL_SCHEMA))


def _smooth_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    discounts: np.ndarray,
    total: np.ndarray | int,
    backoff_prob: np.ndarray | float,
) -> EntryBatch:
    """Compute each n-gram's smoothed probability and weight (log10 gain over ``backoff_prob``)."""
    probability = (counts - discounts.take(counts, mode="clip")) / total + backoff_prob
    return {
        "key": keys,
        "probability": probability,
        "weight": np.log10(probability / backoff_prob),
        "expected": np.ceil(probability * total).astype(np.float32),
    }


def _store_weights(ngrams: DataFrame) -> DataFrame:
    """Checkpoint n-grams sorted by key range for data skipping, then by weight for compression."""
    key_range = F.floor((F.col("key") / 2.0**64 + 0.5) * MAX_PASSES)
    return checkpoint(
        ngrams.sortWithinPartitions(key_range * 1_000 + F.col("weight")),
        _COMPACT_WRITE_OPTIONS,
    )


def compute_perplexities(
    docs: DataFrame, model: NgramModel, hot_ngrams: int = 2**18
) -> DataFrame:
    """Return ``lang``, ``n_tokens``, log10 probability ``score`` and ``perplexity`` for each row.

    The most frequent n-grams, up to ``hot_ngrams``, are broadcast to avoid skewed shards. The rest
    are joined after a Bloom filter drops those that cannot be in the model. Neither optimization
    affects the results, nor does the number of passes over a large model. A null or empty text is
    scored as a single end token.
    """
    spark = docs.sparkSession
    model_size = model.ngrams.count()
    n_passes = _get_pass_count(model_size)
    shards = Shards.holding(
        spark, 16 * model_size // n_passes, get_shuffle_partitions(spark) // n_passes
    )

    # Most n-grams tie at the lowest count, so treat those as hot only if the whole model fits.
    all_hot = model_size <= hot_ngrams
    candidates = model.ngrams if all_hot else model.ngrams.where(F.col("expected") > 1)
    hot_table = select_within_budget(
        candidates.coalesce(shards.count), F.col("expected"), hot_ngrams
    ).toArrow()
    model_weights = model.ngrams.select("key", "weight")

    texts = select_with_doc_key(docs, F.col("lang").cast("string"))
    hot_scores = _score_hot_ngrams(texts, model.order, hot_table)
    partial_scores = [
        hot_scores.select("text_hash", "weight", F.lit(1).alias("copies"))
    ]
    boundaries = (
        [] if all_hot else [2**64 * i // n_passes - 2**63 for i in range(n_passes + 1)]
    )
    for start, stop in pairwise(boundaries):
        key_range = start, stop - 1
        range_scores = _score_key_range(
            texts,
            model.order,
            hot_table,
            model_weights,
            shards,
            key_range,
            model_size // n_passes,
        )
        partial_scores.append(range_scores.withColumn("copies", F.lit(0)))

    # Duplicate texts each add the same weights under one hash, so divide by the number of copies.
    weight = (F.sum("weight") / F.sum("copies")).alias("weight")
    text_weights = union_all(partial_scores).groupBy("text_hash").agg(weight)
    score = F.col("n_tokens") * model.unknown + F.col("weight")
    return join_lookup(hot_scores.drop("weight"), text_weights, ["text_hash"]).select(
        *DOC_KEY_COLUMNS,
        "lang",
        "n_tokens",
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _select_scoring_ngrams(
    tokens: np.ndarray,
    offsets: np.ndarray,
    order: int,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and row indices of n-grams that contribute to a score and pass ``predicate``."""
    keys, all_keys, all_rows = tokens, [], []
    for length in range(1, order + 1):
        if length > 1:
            keys = _extend_ngram_keys(keys[:-1], tokens[length - 1 :])
        mask = predicate(keys)
        # The last start token is not predicted, but it ends the contexts of the first word.
        for end in range(max(order - 2, length - 1)):
            invalid_starts = offsets[:-1] + (end - length + 1)
            mask[invalid_starts[invalid_starts >= 0]] = False
        starts = np.flatnonzero(mask)
        all_keys.append(keys[starts])
        all_rows.append(offsets_to_row_indices(np.searchsorted(starts, offsets)))
    return np.hstack(all_keys), np.hstack(all_rows)


def _score_hot_ngrams(texts: DataFrame, order: int, hot_table: pa.Table) -> DataFrame:
    """Compute and checkpoint each row's ``n_tokens`` and total ``weight`` of hot n-grams."""
    hot_keys = KeyIndex(hot_table["key"].to_numpy())
    hot_weights = hot_table["weight"].to_numpy()

    def score_batch(batch: pa.RecordBatch) -> dict:
        tokens, offsets = _tokenize_and_pad(batch["text"], order)
        keys, rows = _select_scoring_ngrams(tokens, offsets, order, hot_keys.may_hold)
        entries = hot_keys.places(keys)
        matched = np.flatnonzero(entries >= 0)
        return batch_to_columns(batch) | {
            "n_tokens": np.diff(offsets) - (order - 1),
            "weight": np.bincount(
                rows[matched], hot_weights[entries[matched]], len(batch)
            ),
        }

    schema = f"{DOC_KEY_SCHEMA}, lang string, n_tokens bigint, weight double"
    return checkpoint(
        map_unchecked_texts(texts, score_batch, schema, _SCORED_BYTES_PER_BATCH)
    )


def _score_key_range(
    texts: DataFrame,
    order: int,
    hot_table: pa.Table,
    model_weights: DataFrame,
    shards: Shards,
    key_range: tuple[int, int],
    size: int,
) -> DataFrame:
    """Sum the ``weight`` of non-hot n-grams in ``key_range`` by ``text_hash`` and checkpoint it.

    ``size`` is the approximate number of model n-grams in that range.
    """
    low, high = key_range

    def in_range(keys: np.ndarray) -> np.ndarray:
        return (keys >= low) & (keys <= high)

    hot_keys = hot_table["key"].to_numpy()
    hot_keys = KeyIndex(hot_keys[in_range(hot_keys)])
    model_weights = model_weights.where(F.col("key").between(low, high)).coalesce(
        shards.count
    )
    sc = texts.sparkSession.sparkContext
    bloom_broadcast = sc.broadcast(
        build_large_bloom_filter(model_weights, 6 * size, shards)
    )

    def extract_candidates(batch: pa.RecordBatch) -> dict:
        keys, rows = _select_scoring_ngrams(
            *_tokenize_and_pad(batch["text"], order), order, in_range
        )
        is_candidate = bloom_broadcast.value.may_hold(keys)
        maybe_hot = np.flatnonzero(is_candidate & hot_keys.may_hold(keys))
        is_candidate[maybe_hot] = hot_keys.places(keys[maybe_hot]) < 0
        indices = np.flatnonzero(is_candidate)
        # Keep equal text hashes adjacent for better compression.
        indices = indices[np.argsort(rows[indices], kind="stable")]
        hashes = batch["text_hash"].to_numpy()[rows[indices]]
        return shards.deal({"key": keys[indices], "text_hash": hashes})

    schema = packed_schema(key="bigint", text_hash="bigint")
    texts = texts.select("text_hash", "text")
    candidates = map_unchecked_texts(
        texts, extract_candidates, schema, _SCORED_BYTES_PER_BATCH
    )
    sum_by_text = partial(summed, by="text_hash")
    matched = shards.join(
        candidates,
        shards.pack(model_weights),
        sum_by_text,
        "text_hash bigint, weight double",
    )
    try:
        return checkpoint(
            matched.groupBy("text_hash").agg(F.sum("weight").alias("weight"))
        )
    finally:
        bloom_broadcast.destroy()
