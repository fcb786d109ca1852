"""Test fuzzy email matching against a brute-force pairwise comparison. All emails are synthetic."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest

from tests.support import (
    assert_result_schema,
    make_shop,
    collect_rows,
    collect_shuffle_metrics,
)
from tillroll.identity import typos
from tillroll.identity.typos import similar_customer_emails


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def mistyped_addresses() -> list[str | None]:
    rng = random.Random(0)

    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        char = rng.choice("aeé.@1😊\t")
        inserted = text[:pos] + char + text[pos:]
        deleted = text[:pos] + text[pos + 1 :]
        transposed = text[:pos] + text[pos : pos + 2][::-1] + text[pos + 2 :]
        return rng.choice(
            [inserted, deleted, text[:pos] + char + text[pos + 1 :], transposed]
        )

    emails = [
        f"{name}@{host}.test" for name in ("zoë.lee", "sam11", "abab") for host in "ab"
    ]
    for _ in range(200):
        emails.append(add_typo(rng.choice(emails)))
    long_text = "x" * 120 + "y" * 120
    return [
        *emails,
        f"a{long_text}b",
        f"c{long_text}",
        f" {emails[0].upper()} ",
        "",
        "  ",
        None,
    ]


def all_short_words() -> list[str]:
    return [
        "".join(word) for length in range(1, 7) for word in product("aé", repeat=length)
    ]


def lone_pairs() -> list[str]:
    """Return isolated pairs, with no similar third address to supply a required branch point."""
    return [
        "xab",
        "xabab",
        "qqrstu",
        "rstu",
        "klmnop",
        "lmnopk",
        "12345",
        "13245",
        "vwww",
        "vw",
    ]


@pytest.mark.parametrize(
    "addresses", [mistyped_addresses, all_short_words, lone_pairs, list]
)
def test_every_close_pair_is_found_and_no_other(spark, addresses):
    emails = addresses()
    id_by_email = {}
    for customer_id, email in enumerate(emails):
        if email and email.strip(" "):
            id_by_email.setdefault(email.strip(" ").lower(), customer_id)
    candidate_pairs = (
        pair
        for pair in combinations(sorted(id_by_email), 2)
        if abs(len(pair[0]) - len(pair[1])) < 3
    )
    expected = [
        (a, b, d, id_by_email[a], id_by_email[b])
        for a, b in candidate_pairs
        if (d := edit_distance(a, b)) < 3
    ]

    shop = make_shop(
        spark, customers=[{"customer_id": n, "email": e} for n, e in enumerate(emails)]
    )
    result_df = similar_customer_emails(shop)
    assert_result_schema(result_df, "similar_customer_emails")
    assert sorted(collect_rows(result_df)) == expected


@pytest.mark.parametrize(
    "addresses, limit",
    [(mistyped_addresses, 500), (all_short_words, 100), (lone_pairs, 0)],
)
def test_finds_all_pairs_in_oversized_blocks(spark, monkeypatch, addresses, limit):
    monkeypatch.setattr(typos, "MAX_VARIANTS_PER_BLOCK", limit)
    monkeypatch.setattr(typos, "VARIANTS_PER_BATCH", 5_000)
    test_every_close_pair_is_found_and_no_other(spark, addresses)


def test_shuffled_rows_per_email_are_bounded(spark):
    rng = random.Random(0)
    syllables = [a + b for a in "bdfgklmn" for b in "aeiou"]
    emails = ["".join(rng.choices(syllables, k=8)) + "@shop.test" for _ in range(2_000)]
    shop = make_shop(
        spark, customers=[{"customer_id": n, "email": e} for n, e in enumerate(emails)]
    )
    assert sum(
        row_count
        for _, row_count, _ in collect_shuffle_metrics(similar_customer_emails(shop))
    ) < 30 * len(emails)
