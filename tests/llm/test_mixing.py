"""Test source mixing against a sequential implementation of weighted fair queuing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, collect_rows
from tillroll.llm import mixing

# Sorted by code point with nulls last, these sources get weights 5, 2, 1, 5 and 2.
DOCUMENTS_PER_SOURCE = {"Z": 4, "a": 100, "b": 400, "é": 60, None: 36}
WEIGHTS = dict(zip(DOCUMENTS_PER_SOURCE, (5, 2, 1, 5, 2)))
SOURCES = [
    source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
]
ROWS = [
    (i, generate_text(i, (5, 15)[i % 2]), "north", source)
    for i, source in enumerate(SOURCES)
]


def make_mix_plan(docs, **kwargs) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (5, 2, 1)), **kwargs
    )


@pytest.fixture(scope="module")
def mix(spark):
    return make_mix_plan(documents(spark, ROWS))


def test_caps_targets_at_three_epochs_and_redistributes_remainder(mix):
    # Three sources are capped at 120, 1,800 and 1,080 of the 6,000 words. The rest is split 2:1.
    targets = {"Z": 120, "a": 2_000, "b": 1_000, "é": 1_800, None: 1_080}
    usage, words_by_source = mix.usage(), Counter()
    for row in usage.collect():
        assert (row.weight, row.target) == (
            WEIGHTS[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.source_size == 10 * DOCUMENTS_PER_SOURCE[row.source]
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
        words_by_source[row.source] += row.taken
    assert words_by_source == pytest.approx(targets, abs=20)
    assert not any(
        node in get_executed_plan(usage) for node in ("Python", "InArrow", "Cartesian")
    )


def test_order_matches_weighted_fair_queuing(mix):
    copies = mix.sizes.withColumn("epoch", F.explode(F.lit([1, 2, 3])))
    shuffled = copies.orderBy(
        "epoch", F.xxhash64(F.lit(0), "epoch", "doc_id", "text_hash")
    )
    words_by_source, queue = Counter(), []
    for row in shuffled.collect():
        words_by_source[row.source] += row["size"]
        queue.append(
            (words_by_source[row.source] / WEIGHTS[row.source], row.source or "", row)
        )
    expected, remaining_budget = [], 6_000
    for *_, row in sorted(queue):
        remaining_budget -= row["size"]
        if remaining_budget >= 0:
            expected.append((len(expected) + 1, row.doc_id, row.epoch))
    assert (
        sorted(collect_rows(mix.queue.select("position", "doc_id", "epoch")))
        == expected
    )


def test_mix_is_independent_of_partitioning(spark, settings, mix):
    settings({"spark.sql.shuffle.partitions": "3"})
    repartitioned_mix = make_mix_plan(documents(spark, ROWS[::-1]).repartition(5))
    assert to_multiset(collect_rows(repartitioned_mix.usage())) == to_multiset(
        collect_rows(mix.usage())
    )


def test_handles_edge_case_rows_and_weights(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "no weight", "north", "other")])
    )
    weights = [
        ("web", 1.0),
        ("web", 1.0),
        (None, 1.0),
        ("other", None),
        ("absent", 9.0),
    ]
    weights = spark.createDataFrame(weights, "source string, weight double")
    mixed_rows = (
        mixing.plan_mix(docs, weights, budget=10**6, max_epochs=2)
        .documents(docs)
        .collect()
    )

    ids_with_words = {doc_id for doc_id, *_ in EDGE_CASE_ROWS} - {900, 901, 902}
    assert to_multiset((r.doc_id, r.epoch) for r in mixed_rows) == to_multiset(
        (doc_id, epoch) for doc_id in ids_with_words for epoch in (1, 2)
    )
    assert [row.position for row in mixed_rows] == list(range(1, len(mixed_rows) + 1))
    assert {row["size"] for row in mixed_rows} == {"mine"}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_words(spark, rows):
    usage = make_mix_plan(documents(spark, rows)).usage()
    assert collect_rows(usage.select("doc_id", "size", "target", "taken")) == [
        (1, 0, 0, 0)
    ] * len(rows)
