"""Test language identification against a per-word reference implementation and on held-out text."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_rows
from tillroll.llm import language_id

LANGUAGES = sorted(SYLLABLES)
TRAINING_ROWS = [
    (i, generate_text(i, 40, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(30)
]


def extract_alphabetic_words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}+", (text or "").lower())


def features(word: str, length: int) -> list[str]:
    padded = f" {word} " if length > 1 else word
    ngrams = [
        padded[start : start + length] for start in range(len(padded) - length + 1)
    ]
    return ngrams if length else [word]


def predict_language_reference(text: str | None) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for _, training_text, lang in TRAINING_ROWS:
        for length in range(6):
            counts[lang, length].update(
                f
                for w in extract_alphabetic_words(training_text)
                for f in features(w, length)
            )

    def log_frequency(feature: str, table: Counter) -> float:
        return math.log10(table[feature] / table.total()) if feature in table else -7

    word_counts = Counter(extract_alphabetic_words(text))
    scores = dict.fromkeys(LANGUAGES, 0.0)
    for word, count in word_counts.items():
        for length in (0, 5, 4, 3, 2, 1):
            tables = {lang: counts[lang, length] for lang in LANGUAGES}
            if known_features := [
                f
                for f in features(word, length)
                if any(f in t for t in tables.values())
            ]:
                for lang, table in tables.items():
                    scores[lang] += (
                        count
                        * sum(log_frequency(f, table) for f in known_features)
                        / len(known_features)
                    )
                break
    if not word_counts:
        return "und", 0.0
    best_lang = max(scores, key=scores.get)
    score_deltas = (
        (score - scores[best_lang]) / math.sqrt(word_counts.total())
        for score in scores.values()
    )
    return best_lang, 1 / sum(10**delta for delta in score_deltas)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (50, None, "north"),
        (51, "12 !", "digits"),
        (52, "unlabelled words", None),
    ]
    rows = [*TRAINING_ROWS, TRAINING_ROWS[0], *invalid_rows]
    return language_id.train(with_conflicting_columns(documents(spark, rows)))


def test_predictions_match_reference_implementation(spark, model):
    texts = [
        "KARIMOTUSENVAL",
        "la-ci'que ka",
        "zzzñzzz",
        "qq",
        "漢字",
        "12 ?",
        "ни ka la",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    predictions = language_id.identify_language(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert "Exchange" not in get_executed_plan(predictions)
    for (doc_id, text, *_), row in zip(rows, predictions.collect(), strict=True):
        lang, score = predict_language_reference(text)
        assert (row.doc_id, row.lang_pred) == (doc_id, lang)
        assert row.score == pytest.approx(score, abs=1e-3)


def test_identifies_short_held_out_texts_without_labels(spark, model):
    rows = [(i, generate_text(i, 4, LANGUAGES[i % 3])) for i in range(300, 600)]
    predictions = by_id(
        language_id.identify_language(
            documents(spark, rows).select("doc_id", "text"), model
        )
    )
    assert (
        sum(
            row["lang_pred"] == LANGUAGES[doc_id % 3]
            for doc_id, row in predictions.items()
        )
        >= 297
    )


def test_learns_rare_language_with_small_training_budget(spark):
    rows = [(i, generate_text(i, 40)) for i in range(400)] + [
        (500, generate_text(0, 40, "east"), "east")
    ]
    small_model = language_id.train(documents(spark, rows), training_chars=3_000)
    assert small_model.languages == ["east", "north"]
    assert len(small_model.gain) < 6 * 3_000


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert language_id.identify_language(empty_df, model).isEmpty()
    predictions = language_id.identify_language(
        documents(spark, [(1, "ka")]), language_id.train(empty_df)
    )
    assert collect_rows(predictions.select("lang_pred", "score")) == [("und", 0)]
