"""Test the hidden Markov model against brute-force path enumeration and exact token counts."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    by_id,
    documents,
    tokenize_lowercase,
    generate_text,
)
from tests.llm.corpus import with_conflicting_columns as clashing
from tillroll.llm import hidden_markov
from tillroll.llm.batches import sizes_to_offsets

LANGUAGES = list(SYLLABLES)
TRAINING_ROWS = [
    (i, generate_text(i, 150, LANGUAGES[i % 3])) for i in range(60)
] + EDGE_CASE_ROWS[:8]
HELD_OUT_ROWS = [(i, generate_text(i, 150, LANGUAGES[i % 3])) for i in range(100, 115)]
SEQUENCES = [[0, 1, 3, 3, 2], [2], [1, 0, 0], [3, 3, 1]]


def make_random_parameters() -> hidden_markov.HmmParameters:
    dirichlet = np.random.default_rng(1).dirichlet
    return hidden_markov.HmmParameters(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )


def compute_path_probabilities(params, sequence) -> dict[tuple, float]:
    return {
        path: params.start[path[0]]
        * math.prod(params.transition[transition] for transition in pairwise(path))
        * math.prod(params.emission[emission] for emission in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def flatten_sequences(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), sizes_to_offsets(
        [len(sequence) for sequence in sequences]
    )


def test_forward_algorithm_matches_sum_over_all_paths():
    params = make_random_parameters()
    expected = [
        math.log10(sum(compute_path_probabilities(params, s).values()))
        for s in SEQUENCES
    ]
    assert params.log_likelihoods(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def test_expected_counts_weight_paths_by_posterior_probability():
    params = make_random_parameters()
    expected = np.zeros((8, 3))
    for sequence in SEQUENCES:
        path_probabilities = compute_path_probabilities(params, sequence)
        for path, probability in path_probabilities.items():
            transitions = [
                (1 + from_state, to_state) for from_state, to_state in pairwise(path)
            ]
            emissions = [(4 + symbol, state) for symbol, state in zip(sequence, path)]
            for cell in [(0, path[0]), *transitions, *emissions]:
                expected[cell] += probability / sum(path_probabilities.values())
    assert params.expected_counts(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


@pytest.fixture(scope="module")
def model(spark):
    """A model with a low broadcast limit, so most of the vocabulary is looked up with a join."""
    docs = clashing(documents(spark, TRAINING_ROWS))
    return hidden_markov.train(
        docs, states=6, own_symbols=40, broadcast_tokens=60, stretch=100
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    scored = hidden_markov.score(
        clashing(documents(spark, HELD_OUT_ROWS + EDGE_CASE_ROWS)), model
    )
    assert scored.count() == len(HELD_OUT_ROWS + EDGE_CASE_ROWS)
    return by_id(scored)


def test_token_counts_and_unigram_score_are_exact(scores):
    counts = Counter(
        token
        for _, text, *_ in TRAINING_ROWS
        for token in [*tokenize_lowercase(text), None]
    )
    for doc_id, text, *_ in HELD_OUT_ROWS + EDGE_CASE_ROWS:
        tokens, row = [*tokenize_lowercase(text), None], scores[doc_id]
        smoothed_total = counts.total() + len(counts) + 1
        unigram_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), counts.total())
        assert row["n_known"] == sum(token in counts for token in tokens)
        assert row["base_score"] == pytest.approx(unigram_score)
        assert -math.inf < row["score"] < 0


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(scores):
    per_token_gains = [
        (scores[doc_id]["score"] - scores[doc_id]["base_score"]) / 151
        for doc_id, _ in HELD_OUT_ROWS
    ]
    assert min(per_token_gains) > 0.25


def test_fitted_parameters_are_normalized_and_independent_of_partitioning(spark, model):
    params = model.chain
    assert np.allclose(
        [params.start.sum(), *params.transition.sum(1), *params.emission.sum(0)], 1
    )
    assert model.alphabet.parts.sum() == model.tokens + model.distinct_tokens + 1_024

    docs = documents(spark, TRAINING_ROWS).repartition(7)
    retrained_model = hidden_markov.train(
        docs, states=6, own_symbols=40, broadcast_tokens=900, stretch=100
    )
    assert np.allclose(retrained_model.chain.emission, model.chain.emission)


def test_single_state_hmm_reduces_to_unigram_model(spark):
    single_state_model = hidden_markov.train(
        documents(spark, TRAINING_ROWS), states=1, iterations=1, own_symbols=9
    )
    smoothed_total = single_state_model.tokens + single_state_model.distinct_tokens
    oov_correction = math.log10(
        (smoothed_total + 1) / (smoothed_total + hidden_markov.SHARED_SYMBOLS)
    )
    for row in hidden_markov.score(
        documents(spark, HELD_OUT_ROWS), single_state_model
    ).collect():
        assert row.score == pytest.approx(
            row.base_score + row.n_tokens * oov_correction
        )


def test_handles_empty_input(spark, model):
    assert hidden_markov.score(documents(spark, []), model).isEmpty()
    empty_model = hidden_markov.train(documents(spark, []), iterations=1)
    [row] = hidden_markov.score(documents(spark, [(1, "a b")]), empty_model).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(3 * math.log10(1 / hidden_markov.SHARED_SYMBOLS))
