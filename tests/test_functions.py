"""Tests for the rounding and text comparison functions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.types import DecimalType

from tests.support import collect_rows
from tillroll.functions.numbers import ratio
from tillroll.functions.text import (
    fold,
    matches_label,
    is_missing,
    match_key,
    normalised,
)


@pytest.mark.parametrize("places", [1, 2, 4])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_rounds_once_and_half_away_from_zero(spark, settings, places, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(places)
    pence_pairs = [
        (201, 200),
        (-201, 200),
        (201, -200),
        (10_000, 2_000_100),
        (10**27 - 1, 3),
        (1, 10**27),
    ]
    pence_pairs += [
        (rng.randint(-9_999, 9_999), rng.choice([-8, 16, 200, 700, 3_200]))
        for _ in range(999)
    ]
    pairs = [(Decimal(n).scaleb(-2), Decimal(m).scaleb(-2)) for n, m in pence_pairs]
    with localcontext(prec=80):
        expected = [
            (n / m).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
            for n, m in pairs
        ]

    undefined_pairs = [(Decimal(1), Decimal(0)), (None, Decimal(1)), (Decimal(1), None)]
    df = spark.createDataFrame(
        pairs + undefined_pairs, "n decimal(38,2), m decimal(38,2)"
    )
    quotients = collect_rows(df.select(ratio("n", "m", DecimalType(38, places))))
    assert [quotient for (quotient,) in quotients] == [*expected, None, None, None]


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in collect_rows(df.select(column_fn("text")))]


def test_fold_normalises_only_case_and_accents(spark):
    expected_by_input = {
        "CÔTE": "cote",
        "Co\N{COMBINING CIRCUMFLEX ACCENT}te": "cote",
        " Côte\t": " cote\t",
        "Łódź": "lodz",
        "Nguyễn": "nguyen",
        "Straße": "strasse",
        "İzmir": "izmir",
        "ΟΔΌΣ": "οδοσ",
        "が😊£": "が😊£",
        "": "",
        None: None,
    }
    assert apply_to_texts(spark, fold, expected_by_input) == list(
        expected_by_input.values()
    )


def test_only_spaces_are_trimmed(spark):
    texts = [" Zoë ", "\tZoë", "  ", "\t", None]
    assert apply_to_texts(spark, match_key, texts) == ["zoe", "\tzoe", "", "\t", None]
    assert apply_to_texts(spark, normalised, texts) == ["zoë", "\tzoë", "", "\t", None]
    assert apply_to_texts(spark, is_missing, texts) == [False, False, True, False, True]


def test_matches_label_rejects_padded_or_null_status(spark):
    matches = apply_to_texts(
        spark,
        lambda column: matches_label(column, "Failed"),
        ["FAÎLED", "Failed ", None],
    )
    assert matches == [True, False, False]
