"""Test spaced-seed matching against a brute-force comparison of every item at every offset."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import (
    LONG_DOC_ID,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, collect_rows
from tillroll.llm.decontamination import (
    OverlapRule,
    summarize_contamination,
    decontaminate,
    find_overlaps,
)

# Synthetic benchmark items, ranging from too short for any seed mask to several windows long.
BENCHMARK_ITEMS = [
    words_of(generate_text(f"item {n}", n)) for n in (3, 6, 7, 10, 11, 13, 14, 20, 45)
]


def benchmark(spark, rows=None):
    rows = (
        [(item_id, " ".join(item)) for item_id, item in enumerate(BENCHMARK_ITEMS)]
        if rows is None
        else rows
    )
    return spark.createDataFrame(rows, "item_id bigint, text string")


def find_overlaps_brute_force(words: list[str], item: list[str]) -> list[tuple]:
    """Return the passage, match count and substitution count for each overlap."""
    min_matches, overlaps = min(len(item), 11), []
    word_by_position = dict(enumerate(words))
    for offset in range(-len(item), len(words)):
        match_positions = [
            pos
            for pos, word in enumerate(item, offset)
            if word_by_position.get(pos) == word
        ]
        runs = [
            match_positions[i : i + min_matches]
            for i in range(len(match_positions) - min_matches + 1)
        ]
        if dense_runs := [run for run in runs if run[-1] - run[0] < 14]:
            first, last = dense_runs[0][0], dense_runs[-1][-1]
            n_matches = sum(first <= pos <= last for pos in match_positions)
            overlaps.append(
                (
                    " ".join(words[first : last + 1]),
                    n_matches,
                    last - first + 1 - n_matches,
                )
            )
    return overlaps if len(item) >= 7 else []


def test_overlaps_match_brute_force(spark):
    rng, texts = random.Random(0), []
    for seed in range(250):
        words = words_of(generate_text(seed, rng.choice((0, 0, 30))))
        for item in rng.sample(BENCHMARK_ITEMS, 2):
            substitution_rate, start = rng.choice((0, 0.1, 0.2, 0.3)), rng.choice(
                (0, 0, 3)
            )
            words += [
                "other" if rng.random() < substitution_rate else word
                for word in item[start:]
            ]
        texts.append(" ".join(words))
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        for overlap in find_overlaps_brute_force(text.split(), item)
    ]
    actual = [
        (
            r.doc_id,
            r.item_id,
            texts[r.doc_id][r.start : r.end],
            r.matched_words,
            r.substitutions,
        )
        for r in find_overlaps(
            documents(spark, enumerate(texts)), benchmark(spark)
        ).collect()
    ]
    assert sorted(actual) == sorted(expected)
    assert sum(overlap[-1] >= 3 for overlap in actual) > 20


def test_finds_each_occurrence_of_repeated_passage_once(spark):
    passage = " ".join(BENCHMARK_ITEMS[-1]) + " "
    overlaps = find_overlaps(documents(spark, [(1, passage * 3_000)]), benchmark(spark))
    expected = [(i * len(passage), 1.0) for i in range(3_000)]
    assert sorted(collect_rows(overlaps.select("start", "item_coverage"))) == expected


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask finds"):
        OverlapRule(masks=("111111",))


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    passage = " ".join(BENCHMARK_ITEMS[-1])
    reformatted = "“" + ",\n - ".join(BENCHMARK_ITEMS[-1]).upper() + "”"
    leaked_passages = {
        906: passage,
        None: reformatted,
        LONG_DOC_ID: f"{passage} {passage}",
    }
    rows = [
        (
            doc_id,
            f"{text} {leaked_passages[doc_id]}" if doc_id in leaked_passages else text,
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "a clean text without an id")])
    )
    items = benchmark(
        spark, [(None, passage), (8, passage), (5, passage), (1, None), (2, "")]
    )

    overlaps = find_overlaps(docs, items).select("doc_id", "item_id", "item_coverage")
    assert to_multiset(collect_rows(overlaps)) == to_multiset(
        (doc_id, 5, 1.0) for doc_id in (906, None, LONG_DOC_ID, LONG_DOC_ID)
    )
    clean_rows = [
        row
        for row in collect_rows(docs)
        if row[0] not in leaked_passages or "clean" in row[1]
    ]
    assert to_multiset(collect_rows(decontaminate(docs, items))) == to_multiset(
        clean_rows
    )
    report = summarize_contamination(docs, items).select("doc_id", "contaminated")
    assert to_multiset(collect_rows(report)) == to_multiset(
        (row[0], row[0] in leaked_passages) for row in collect_rows(docs)
    )


def test_handles_empty_input(spark):
    assert summarize_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    assert decontaminate(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
