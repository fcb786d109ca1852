"""Example-based and round-trip tests for chat formatting, using synthetic turns."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, get_executed_plan, collect_rows
from tillroll.llm import chat


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_their_text(spark):
    rows = [
        (1, 2, "assistant", "b</s>"),
        (1, 0, "user", "😊?"),
        (1, 1, "assistant", "a"),
    ]
    [example] = chat.format_conversations(turns(spark, rows)).collect()
    assert example.text == (
        r"<|turn|>user<|text|>😊?</s><|turn|>assistant<|text|>a<|more|>b<\/s></s>"
    )
    assert example.n_messages == 2
    assert [example.text[start:end] for start, end in example.loss_spans] == [
        "a",
        r"b<\/s>",
    ]


def make_adversarial_rows() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *chat.DEFAULT_TEMPLATE.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "|more|>",
        "\n",
        "😊",
        "$0",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "system", "<|text|>", None]
    rows = [
        (
            rng.choice([None, *range(40), *[7] * 20]),
            rng.choice([None, *range(25)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 8)))
            or rng.choice(("", None)),
        )
        for _ in range(900)
    ]
    return [*rows, *rows[:30], (99, 0, "assistant", "<" + "\\" * 300_000 + "/s>")]


@pytest.mark.parametrize("turns_per_part", [1_000, 4])
def test_formatted_conversations_round_trip(spark, turns_per_part):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in make_adversarial_rows():
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )

    input_df = with_conflicting_columns(turns(spark, make_adversarial_rows()))
    examples = chat.format_conversations(input_df, turns_per_part=turns_per_part)
    digests = chat.audit_examples(examples)
    assert to_multiset(row[:5] for row in collect_rows(digests)) == to_multiset(
        expected
    )
    assert not any(
        node in get_executed_plan(digests) for node in ("EvalPython", "InArrow")
    )
    for row in examples.withColumn("turns", chat.parse_turns(F.col("text"))).collect():
        assert len(row.turns) <= turns_per_part
        assert row.text.count("</s>") == row.text.count("<|turn|>") == row.n_messages
        assert not any(token in row.text for token in chat.DEFAULT_TEMPLATE.reserved)


@pytest.mark.parametrize(
    "marks", [{"body": "\n"}, {"closing": "<a<b>"}, {"joint": "<|turn|>+"}]
)
def test_rejects_template_that_cannot_round_trip(marks):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**marks)


def test_handles_empty_input(spark):
    assert chat.audit_examples(chat.format_conversations(turns(spark, []))).isEmpty()
