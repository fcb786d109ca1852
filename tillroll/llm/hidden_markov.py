"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Tokens are ASCII-lowercased words, plus an end-of-sequence (EOS) token after each text. States emit
symbols: each frequent token has a dedicated symbol, and the rest are hashed by suffix into shared
symbols. A shared symbol's probability is split among its tokens using add-one smoothing, with one
extra pseudocount for an unseen token. The HMM parameters therefore have a fixed size and are sent
to every task, while the full vocabulary grows with the corpus and is looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    sizes_to_offsets,
    batch_to_columns,
    group_values_by_row,
    map_texts,
    offsets_to_row_indices,
    places,
    slice_by_cost,
)
from tillroll.llm.bounded import select_within_budget
from tillroll.llm.documents import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA, select_with_doc_key
from tillroll.llm.lookups import with_joined_weights
from tillroll.llm.words import EncodedWords, hash_words
from tillroll.session import checkpoint, checkpoint_measuring, release

SHARED_SYMBOLS = 1_024
_SUFFIX_LENGTH = 3
_TOKENS_PER_BATCH = 400_000
_INITIAL_SELF_TRANSITION_PROB = 0.95

# Per time step: packed slice, prior and posterior P(state), and P(symbol | earlier symbols).
_Step = tuple[slice, np.ndarray, np.ndarray, np.ndarray]


class _TokenBatch:
    """A batch's tokens, as ``codes`` indexing ``keys`` and ``endings``. EOS is the empty string."""

    def __init__(self, texts: pa.Array):
        words = EncodedWords(pc.ascii_lower(texts))
        vocabulary = pa.concat_arrays(
            [words.spellings, pa.array([""], words.spellings.type)]
        )
        suffixes = pc.utf8_slice_codeunits(
            vocabulary, -_SUFFIX_LENGTH
        ).dictionary_encode()
        self.codes = np.insert(words.codes, words.bounds[1:], len(words.spellings))
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.keys = hash_words(vocabulary)
        self.endings = (
            hash_words(suffixes.dictionary)[suffixes.indices.to_numpy()]
            % SHARED_SYMBOLS
        )


@dataclass(frozen=True)
class Alphabet:
    """Frequent tokens in descending count order, with each symbol's smoothed count in ``parts``.

    Shared symbols come first, followed by the dedicated symbols of the most frequent tokens.
    """

    keys: pd.Index
    counts: np.ndarray
    parts: np.ndarray

    def symbols(self, tokens: _TokenBatch) -> np.ndarray:
        """Map each token to its symbol ID."""
        symbol_ids = self.keys.get_indexer(tokens.keys) + SHARED_SYMBOLS
        is_dedicated = (symbol_ids >= SHARED_SYMBOLS) & (symbol_ids < len(self.parts))
        return np.where(is_dedicated, symbol_ids, tokens.endings).astype(
            self.symbol_type
        )[tokens.codes]

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.parts))


class _PackedSequences:
    """Sequences packed in time-major order, so one slice holds step t of all active sequences.

    Longer sequences come first within a step. ``slots`` maps input positions to packed positions.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self.steps = sizes_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self.slots = self.steps[places(offsets)] + np.repeat(ranks, lengths)
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.slots] = symbols


@dataclass(frozen=True)
class HmmParameters:
    """Initial state, transition (rows sum to 1) and emission (columns sum to 1) probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def _forward(self, packed: _PackedSequences) -> Iterator[_Step]:
        prior = self.start[None, :]
        ones = np.ones_like(self.start)[:, None]
        for start, end in pairwise(packed.steps.tolist()):
            prior = prior[: end - start]
            posterior = self.emission.take(packed.symbols[start:end], axis=0)
            posterior *= prior
            scale = posterior.dot(ones)
            posterior /= scale
            yield slice(start, end), prior, posterior, scale
            prior = posterior.dot(self.transition)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each non-empty sequence's exact log10 likelihood, summing over all state paths."""
        packed = _PackedSequences(symbols, offsets)
        scales = np.empty((len(symbols), 1))
        for step, _, _, scale in self._forward(packed):
            scales[step] = scale
        return np.add.reduceat(np.log10(scales[packed.slots, 0]), offsets[:-1])

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return forward-backward counts per state: a start row, then transitions, then emissions.

        The backward pass smooths each filtered posterior using the ratio of the next step's
        smoothed posterior to its prior.
        """
        packed = _PackedSequences(symbols, offsets)
        states = len(self.start)
        transition_weights = np.zeros((states, states))
        emission_counts = np.zeros(self.emission.size)
        flat_indices = np.arange(len(emission_counts)).reshape(-1, states)
        posterior_ratio = np.empty_like(self.transition[:0])
        for step, prior, posterior, _ in reversed(list(self._forward(packed))):
            nonfinal_posterior = posterior[: len(posterior_ratio)]
            transition_weights += nonfinal_posterior.T.dot(posterior_ratio)
            nonfinal_posterior *= posterior_ratio.dot(self.transition.T)
            posterior_ratio = posterior / prior
            occupancy = posterior.astype(np.float64)
            np.add.at(
                emission_counts,
                flat_indices.take(packed.symbols[step], axis=0).ravel(),
                occupancy.ravel(),
            )
        start_counts = occupancy.sum(axis=0)
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transition,
                emission_counts.reshape(-1, states),
            ]
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A trained model. ``rare`` has the ``key`` and ``count`` of each token not in the alphabet."""

    alphabet: Alphabet
    chain: HmmParameters
    rare: DataFrame
    tokens: int
    distinct_tokens: int


def train(
    docs: DataFrame,
    states: int = 16,
    iterations: int = 5,
    own_symbols: int = 2**14,
    broadcast_tokens: int = 2**18,
    stretch: int = 1_024,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit a model on all tokens in the ``text`` column.

    Each iteration sums expected counts per partition, combines them in a shuffle, and collects only
    the totals. Texts are split into chunks of at most ``stretch`` tokens to bound memory use in the
    backward pass. Counts for up to ``broadcast_tokens`` frequent tokens are sent to every task, and
    up to ``own_symbols`` of those tokens get a dedicated symbol. A null text is a single EOS token,
    duplicate rows are all counted, and empty input gives a model that treats every token as unseen.
    """
    texts = docs.select("text")
    token_counts = map_texts(
        texts, _count_tokens, "key bigint, ending smallint, count bigint"
    )
    vocabulary, metrics = checkpoint_measuring(
        token_counts.groupBy("key").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        ),
        tokens=F.sum("count"),
        distinct=F.count("*"),
    )
    alphabet = _build_alphabet(vocabulary, own_symbols, broadcast_tokens)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        tokens = _TokenBatch(batch["text"])
        split_indices = np.flatnonzero(places(tokens.bounds) % stretch == 0)[1:]
        return {
            "symbols": [
                chunk.tobytes()
                for chunk in np.split(alphabet.symbols(tokens), split_indices)
            ]
        }

    chunks = checkpoint(map_texts(texts, encode_batch, "symbols binary"))
    params = _initialize_parameters(alphabet, states, seed)
    for _ in range(iterations):
        params = _reestimate_parameters(
            _aggregate_expected_counts(chunks, params, alphabet.symbol_type), alphabet
        )
    release(chunks)

    is_rare = (
        F.col("count") < int(alphabet.counts[-1])
        if len(alphabet.counts)
        else F.lit(True)
    )
    rare_tokens = vocabulary.where(is_rare).select("key", "count")
    return HiddenMarkovModel(
        alphabet, params, rare_tokens, metrics["tokens"] or 0, metrics["distinct"]
    )


def _count_tokens(batch: pa.RecordBatch) -> dict:
    tokens = _TokenBatch(batch["text"])
    counts = np.bincount(tokens.codes, minlength=len(tokens.keys))
    nonzero = counts > 0
    return {
        "key": tokens.keys[nonzero],
        "ending": tokens.endings[nonzero],
        "count": counts[nonzero],
    }


def _build_alphabet(
    vocabulary: DataFrame, own_symbols: int, broadcast_tokens: int
) -> Alphabet:
    frequent = select_within_budget(
        vocabulary, F.col("count"), broadcast_tokens
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("key", "ascending")])
    keys, suffix_buckets, counts = (
        frequent[name].to_numpy() for name in ("key", "ending", "count")
    )
    # Keep singleton tokens in the shared symbols, where they serve as a proxy for unseen words.
    n_dedicated = min(own_symbols, np.count_nonzero(counts > 1))
    shared_counts = 1.0 - np.bincount(
        suffix_buckets[:n_dedicated], counts[:n_dedicated] + 1, SHARED_SYMBOLS
    )
    for bucket, smoothed_count in (
        vocabulary.groupBy("ending").agg(F.sum(F.col("count") + 1)).collect()
    ):
        shared_counts[bucket] += smoothed_count
    return Alphabet(
        pd.Index(keys),
        counts,
        np.concatenate([shared_counts, counts[:n_dedicated] + 1]),
    )


def _initialize_parameters(alphabet: Alphabet, states: int, seed: int) -> HmmParameters:
    """Initialize states with strong self-transitions and randomly perturbed symbol frequencies."""
    noise = np.random.default_rng(seed).lognormal(size=(len(alphabet.parts), states))
    self_transition_prob = _INITIAL_SELF_TRANSITION_PROB
    return HmmParameters(
        np.full(states, 1 / states),
        self_transition_prob * np.eye(states) + (1 - self_transition_prob) / states,
        _normalize(alphabet.parts[:, None] * noise, axis=0),
    )


def _aggregate_expected_counts(
    chunks: DataFrame, params: HmmParameters, symbol_type: np.dtype
) -> np.ndarray:
    """Sum :meth:`HmmParameters.expected_counts` over all partitions (the E-step).

    Single precision is enough for per-token posteriors. Totals and scores use double precision.
    """
    params = HmmParameters(*(probs.astype(np.float32) for probs in astuple(params)))
    state_cols = [f"state_{state}" for state in range(len(params.start))]
    shape = (1 + len(state_cols) + len(params.emission), len(state_cols))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            lengths = (
                pc.binary_length(batch["symbols"]).to_numpy() // symbol_type.itemsize
            )
            length_order = np.argsort(lengths, kind="stable")
            encoded = batch["symbols"].to_numpy(zero_copy_only=False)
            for batch_slice in slice_by_cost(lengths[length_order], _TOKENS_PER_BATCH):
                indices = length_order[batch_slice]
                symbols = np.frombuffer(b"".join(encoded[indices]), symbol_type)
                total += params.expected_counts(
                    symbols, sizes_to_offsets(lengths[indices])
                )
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], ["row", *state_cols]
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in state_cols)])
    rows, *sums = (
        chunks.mapInArrow(aggregate_partition, schema)
        .groupBy("row")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    counts = np.zeros(shape)
    counts[rows.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return counts


def _reestimate_parameters(counts: np.ndarray, alphabet: Alphabet) -> HmmParameters:
    """Fit parameters to the counts (the M-step), with pseudocounts to avoid zero probabilities."""
    states = counts.shape[1]
    start_counts = counts[0]
    transition_counts = counts[1 : 1 + states]
    emission_counts = counts[1 + states :]
    prior = _normalize(emission_counts.sum(axis=0) + 1)
    emission = alphabet.parts[:, None] * _normalize(emission_counts + prior)
    return HmmParameters(
        _normalize(start_counts + prior),
        _normalize(transition_counts + prior),
        _normalize(emission, axis=0),
    )


def _normalize(weights: np.ndarray, axis: int = -1) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def score(docs: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Compute the log10 probability of each row's full text.

    ``score`` is the HMM score from the scaled forward algorithm, which does not underflow at any
    text length. ``base_score`` is an add-one smoothed unigram baseline using the same counts.
    ``n_known`` is how many of the row's ``n_tokens`` tokens were seen in training, and
    ``train_tokens`` is the training corpus size. A null or empty text is a single EOS token.
    """
    alphabet, params = model.alphabet, model.chain

    def score_batch(batch: pa.RecordBatch) -> dict:
        tokens = _TokenBatch(batch["text"])
        symbols = alphabet.symbols(tokens)
        rows = offsets_to_row_indices(tokens.bounds)
        alphabet_indices = alphabet.keys.get_indexer(tokens.keys)[tokens.codes]
        is_frequent = alphabet_indices >= 0
        log_counts = np.log10(alphabet.counts[alphabet_indices[is_frequent]] + 1)
        log_normalizers = np.bincount(rows, np.log10(alphabet.parts)[symbols])
        return batch_to_columns(batch) | {
            "n_tokens": np.diff(tokens.bounds),
            "n_frequent": np.bincount(rows[is_frequent], minlength=len(batch)),
            "frequent_weight": np.bincount(rows[is_frequent], log_counts, len(batch)),
            "one_part_each": params.log_likelihoods(symbols, tokens.bounds)
            - log_normalizers,
            "keys": group_values_by_row(
                tokens.keys[tokens.codes[~is_frequent]], rows[~is_frequent], len(batch)
            ),
        }

    partial_scores = map_texts(
        select_with_doc_key(docs),
        score_batch,
        f"{DOC_KEY_SCHEMA}, n_tokens bigint, n_frequent bigint, frequent_weight double, "
        "one_part_each double, keys array<bigint>",
    )
    rare_weights = model.rare.select("key", F.log10(F.col("count") + 1).alias("weight"))
    log_count_sum = F.col("frequent_weight") + F.col("joined_weight")
    log_unigram_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return with_joined_weights(partial_scores, rare_weights).select(
        *DOC_KEY_COLUMNS,
        "n_tokens",
        (F.col("n_frequent") + F.col("joined_keys")).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (log_count_sum - F.col("n_tokens") * log_unigram_total).alias("base_score"),
        (log_count_sum + F.col("one_part_each")).alias("score"),
    )
