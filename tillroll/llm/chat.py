"""Format conversations as training text with a loss mask, using only native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import extract_substrings
from tillroll.operators.ordering import SkewAwareWindow
from tillroll.operators.rows import with_column_no_inline

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a message as ``opening`` + role + ``body`` + text + ``closing``.

    ``joint`` separates the texts of merged turns. These delimiters and the tokenizer's ``reserved``
    tokens are control strings. A control string inside a text or role is escaped by inserting a
    backslash after its first character. Occurrences that already have backslashes there get one
    more, so escaping is reversible and all other text is unchanged.
    """

    opening: str = "<|turn|>"
    body: str = "<|text|>"
    joint: str = "<|more|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        forbidden = {"\\", *(control[:1] for control in self.controls)}
        for control in self.controls:
            if len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:]):
                raise ValueError(
                    f"{control!r} needs two characters or more, no backslash, and after its first "
                    "character none that starts a control string."
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(
                    f"{control!r} is also the start of another control string."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.body, self.joint, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        lookarounds = (
            rf"(?<={re.escape(c[0])}\\)(?=\\*+{re.escape(c[1:])})"
            for c in self.controls
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(lookarounds)})", "")


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1_000,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    The output columns are ``conv_id``, ``part``, ``n_messages`` (after merging consecutive turns
    with the same role), the formatted ``text``, and ``loss_spans``. Each span gives the ``start``
    and ``end`` of a text from one of the ``trained_roles``, as zero-based, end-exclusive code point
    offsets. Conversations are split into parts of at most ``turns_per_part`` turns, numbered from
    0. Parts are formatted independently across tasks, which bounds row and group sizes.

    A null text or role is treated as an empty string. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no examples.
    """
    normalized_turns = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    window = SkewAwareWindow(normalized_turns, ["unnumbered", "turn"], ["conv_id"])
    numbered = window.row_number(normalized_turns, "number", ties=["role", "text"])
    part = F.floor((F.col("number") - 1) / turns_per_part).alias("part")
    turn = F.struct(
        "number", *(template.escape(F.col(c)).alias(c) for c in ("role", "text"))
    )
    parts = numbered.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    messages = F.aggregate("turns", F.array().cast(_MESSAGES_TYPE), _add_turn)
    return with_column_no_inline(parts, "messages", messages).select(
        "conv_id",
        "part",
        F.size("messages").alias("n_messages"),
        _render_messages(template).alias("text"),
        _compute_loss_spans(template, trained_roles).alias("loss_spans"),
    )


def _add_turn(messages: Column, turn: Column) -> Column:
    """Merge a turn into the last message if their roles match; otherwise append a new message."""
    last = F.get(messages, F.size(messages) - 1)
    updated_last = last.withField("texts", F.array_append(last["texts"], turn["text"]))
    merged = F.array_append(F.slice(messages, 1, F.size(messages) - 1), updated_last)
    new_message = F.struct(
        turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
    )
    appended = F.concat(messages, F.array(new_message))
    return F.when(last["role"] == turn["role"], merged).otherwise(appended)


def _render_header(template: ChatTemplate, message: Column) -> Column:
    return F.concat(F.lit(template.opening), message["role"], F.lit(template.body))


def _render_messages(template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        texts = F.concat_ws(template.joint, message["texts"])
        return F.concat(
            _render_header(template, message), texts, F.lit(template.closing)
        )

    return F.concat_ws("", F.transform("messages", render_message))


def _compute_loss_spans(template: ChatTemplate, trained_roles: Sequence[str]) -> Column:
    """Compute the offsets in the rendered output of each text from the ``trained_roles``."""
    escaped_roles = [template.escape(F.lit(role)) for role in trained_roles]

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def accumulate_message(acc: Column, message: Column) -> Column:
        def accumulate_text(state: Column, text: Column) -> Column:
            end = state["at"] + F.length(text)
            span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
            spans = F.when(
                message["role"].isin(escaped_roles), F.concat(state["spans"], span)
            )
            return make_state(
                end + len(template.joint), spans.otherwise(state["spans"])
            )

        def finish_message(state: Column) -> Column:
            return make_state(
                state["at"] - len(template.joint) + len(template.closing),
                state["spans"],
            )

        initial_state = make_state(
            acc["at"] + F.length(_render_header(template, message)), acc["spans"]
        )
        return F.aggregate(
            message["texts"], initial_state, accumulate_text, finish_message
        )

    return F.aggregate(
        "messages",
        make_state(F.lit(0), F.array().cast(_SPANS_TYPE)),
        accumulate_message,
    )["spans"]


def parse_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text into its original turns, an array of ``role`` and ``text`` structs."""

    def parse_message(message: Column) -> Column:
        role = template.unescape(F.substring_index(message, template.body, 1))
        body = F.substring_index(
            F.substring_index(message, template.body, -1), template.closing, 1
        )
        texts = F.transform(F.split(body, re.escape(template.joint)), template.unescape)
        return F.struct(role.alias("role"), texts.alias("texts"))

    def split_into_turns(message: Column) -> Column:
        role = message["role"].alias("role")
        return F.transform(
            message["texts"], lambda content: F.struct(role, content.alias("text"))
        )

    messages = F.filter(
        F.split(text, re.escape(template.opening)), lambda _, index: index > 0
    )
    return F.flatten(
        F.transform(F.transform(messages, parse_message), split_into_turns)
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute checksums from formatted examples to verify that no text was lost or mis-masked.

    Returns one row per conversation with ``n_turns``; ``turns_sha256`` over all roles and texts,
    each followed by a newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss
    spans; ``formatted_chars``; and ``n_messages``. Partial SHA-256 digests cannot be merged, so
    this is the only step that needs a conversation's full text in one row.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def concat_parts(col_name: str) -> Column:
        return F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("part", col_name)))[col_name]
        )

    loss_texts = extract_substrings(
        F.col("text"), F.col("loss_spans.start"), F.col("loss_spans.end")
    )
    parts = examples.withColumn(
        "turns", parse_turns(F.col("text"), template)
    ).withColumns(
        {
            "transcript": F.concat_ws("", F.transform("turns", serialize_turn)),
            "loss_text": F.concat_ws("", F.transform(loss_texts, template.unescape)),
        }
    )
    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(concat_parts("transcript"), 256).alias("turns_sha256"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        F.sha2(concat_parts("loss_text"), 256).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum("n_messages").alias("n_messages"),
    )
