"""Test quality signal counts against brute force, and adaptive per-group thresholds."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, get_executed_plan, collect_rows
from tillroll.llm import quality_rules


def count_signals_brute_force(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, gram in enumerate(ngrams)
        if ngram_counts[gram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(map(str.isupper, text or "")),
        sum(a == b for a, b in zip(words, words[1:])),
    )


def test_signal_counts_match_brute_force_without_udfs_or_shuffle(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "B# ", "\n", " \r\n", "😊|"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for i in range(300)
    ]
    rows += [(300, "w " * 8), (301, "w " * 9), (302, "w " * 20_000), *EDGE_CASE_ROWS]
    counts_df = quality_rules.count_signals(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [(doc_id, *count_signals_brute_force(text)) for doc_id, text, *_ in rows]
    assert to_multiset(
        collect_rows(counts_df.drop("text_hash", "lang", "source"))
    ) == to_multiset(expected)
    assert not any(
        node in get_executed_plan(counts_df)
        for node in ("Python", "InArrow", "Exchange")
    )


def generate_text_with_symbols(seed) -> str:
    return generate_text(seed, 120).replace(" ", "<> ")


@pytest.fixture(scope="module")
def docs(spark):
    passage = generate_text("passage", 15).replace("\n", " ")
    rows = [(i, generate_text(i, 120)) for i in range(160)]
    rows += [
        (i, generate_text_with_symbols(i), "north", "code") for i in range(200, 235)
    ]
    rows += [
        (i, generate_text_with_symbols(i), "south", f"site{i}") for i in range(240, 250)
    ]
    rows += [
        (300, generate_text_with_symbols(300)),
        (301, generate_text(301, 120).upper()),
        (302, " ".join(f"{word} {word}" for word in words_of(generate_text(302, 60)))),
        (303, generate_text_with_symbols(303), "north", "tiny source"),
        (304, generate_text(304, 19)),
        (305, generate_text(305, 20)),
        (306, f"{passage} {generate_text(306, 70)} {passage}"),
        (307, f"{passage} {generate_text(307, 69)} {passage}"),
    ]
    return with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))


@pytest.fixture(scope="module")
def verdicts(docs):
    evaluated_df = quality_rules.evaluate_rules(docs, min_documents=10)
    assert evaluated_df.count() == docs.count()
    return by_id(evaluated_df)


def test_thresholds_adapt_to_each_source(verdicts):
    assert all(verdicts[doc_id]["kept"] for doc_id in (*range(160), *range(200, 235)))
    assert "symbols" in verdicts[300]["broken_rules"] and not verdicts[300]["kept"]
    assert [verdicts[doc_id]["broken_rules"] for doc_id in (301, 302)] == [
        ["capitals"],
        ["doubled_words"],
    ]


def test_small_groups_fall_back_to_language_or_corpus_thresholds(verdicts):
    assert "symbols" in verdicts[303]["broken_rules"]
    assert all(verdicts[doc_id]["kept"] for doc_id in range(240, 250))
    assert verdicts[905]["kept"]


def test_base_rule_boundary_values(verdicts):
    assert [
        doc_id for doc_id in (304, 305, 306, 307) if verdicts[doc_id]["base_failed"]
    ] == [304, 307]
    assert [verdicts[doc_id]["kept"] for doc_id in (900, 901, 902, 906, None)] == [
        False
    ] * 3 + [True] * 2


def test_filter_returns_passing_rows_unchanged(docs, verdicts):
    expected = [row for row in collect_rows(docs) if verdicts[row[0]]["kept"]]
    assert to_multiset(
        collect_rows(quality_rules.filter_by_rules(docs, min_documents=10))
    ) == to_multiset(expected)


def test_evaluate_rules_handles_empty_input(spark):
    assert quality_rules.evaluate_rules(documents(spark, [])).isEmpty()
