"""Test license scanning on texts with injected and deliberately modified notices."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan
from tillroll.llm import license_templates as wordings
from tillroll.llm import licenses
from tillroll.llm.license_templates import COMMON_LICENSES, LicenseTemplate


def scan_texts(spark, texts, index=None) -> list[list[tuple]]:
    """Return the ``(license, coverage, matched passage)`` findings for each text."""
    findings = [[] for _ in texts]
    for row in (
        licenses.scan_licenses(documents(spark, enumerate(texts)), index)
        .orderBy("start")
        .collect()
    ):
        findings[row.doc_id].append(
            (row.license, row.coverage, texts[row.doc_id][row.start : row.end])
        )
    return findings


def compute_unbanded_score(template, words) -> int:
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, template_word in enumerate(template, 1):
        for j, word in enumerate(words, 1):
            diagonal_score = scores[i - 1, j - 1] + (2 if word == template_word else -1)
            scores[i, j] = max(
                0, diagonal_score, scores[i - 1, j] - 1, scores[i, j - 1] - 1
            )
    return scores.max()


def test_wide_band_finds_optimal_local_alignment():
    rng = random.Random(0)
    for _ in range(200):
        template, words = (
            rng.choices(range(4), k=rng.randint(1, 14)) for _ in range(2)
        )
        assert licenses.align(template, words, 0, 14).score == compute_unbanded_score(
            template, words
        )


def test_winnowing_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(0).permutation(200)
    fingerprints = set(hashes[licenses.winnow(hashes, 4)])
    assert fingerprints == {hashes[start : start + 4].min() for start in range(197)}


def test_detects_every_template_with_correct_license_and_full_coverage(spark):
    texts = [
        f"😊 {generate_text(text, 30)}\n{text}\n{generate_text(1, 30)}"
        for _, text in COMMON_LICENSES
    ]
    assert scan_texts(spark, texts) == [
        [(spdx, 1.0, text)] for spdx, text in COMMON_LICENSES
    ]


def test_detects_edited_license_in_block_comment_with_partial_coverage(spark):
    words = wordings.MIT.upper().split()
    edited = [
        *words[:20],
        "kindly",
        "and",
        "gladly",
        *words[20:40],
        "trade",
        *words[45:],
    ]
    text = "/*\n" + "".join(
        f" * {' '.join(edited[start : start + 7])}\n" for start in range(0, 99, 7)
    )
    [[(spdx, coverage, passage)]] = scan_texts(spark, [text])
    assert (spdx, coverage) == ("MIT", pytest.approx(1 - 5 / len(words)))
    assert passage.startswith("PERMISSION IS") and passage.endswith("SOFTWARE.")


def test_detects_multiple_notices_and_ignores_near_misses(spark):
    multi_notice_text = (
        "All rights reserved. All rights reserved. Licensed under CC BY-NC 4.0."
    )
    truncated_mit = " ".join(wordings.MIT.split()[:40])
    near_misses = [
        "Released under the Kettle License.",
        "Licensed under CC BY-NC 9.0.",
        truncated_mit,
    ]
    findings, *near_miss_findings = scan_texts(
        spark, [multi_notice_text, *near_misses, "All rights", "reserved"]
    )
    reserved = ("LicenseRef-All-Rights-Reserved", 1.0, "All rights reserved.")
    assert findings == [
        reserved,
        reserved,
        ("CC-BY-NC-4.0", 1.0, "Licensed under CC BY-NC 4.0."),
    ]
    assert near_miss_findings == [[]] * 5


def test_handles_null_short_and_duplicate_custom_templates(spark):
    templates = [
        ("none", None),
        ("marks", "* *"),
        ("first", "Copyleft"),
        ("second", "copyleft!"),
    ]
    index = licenses.LicenseIndex(LicenseTemplate(*template) for template in templates)
    assert scan_texts(spark, ["a COPYLEFT b"], index) == [[("first", 1.0, "COPYLEFT")]]
    assert scan_texts(spark, ["anything"], licenses.LicenseIndex([])) == [[]]


def test_scans_edge_case_rows_in_full_without_shuffle(spark):
    rows = [
        (row[0], row[1] and f"{row[1]} Released under the MIT License")
        for row in EDGE_CASE_ROWS
    ]
    findings = licenses.scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert [row.doc_id for row in findings.collect()] == [
        doc_id for doc_id, text in rows if text
    ]
    assert "Exchange" not in get_executed_plan(findings)
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()
