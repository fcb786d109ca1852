"""Rule-based quality filtering with adaptive thresholds per language and source.

An outlier in news can be normal in source code, so no signal has a fixed threshold. A document
violates a rule if its signal is far outside the interquartile range (IQR) for its language and
source. Only Spark expressions are used; texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import quantiles
from tillroll.llm.documents import DOC_KEY_COLUMNS, select_with_doc_key, anti_join_docs
from tillroll.llm.words import WORD_PATTERN, bind_once, index_range, split_words
from tillroll.operators.joins import join_lookup
from tillroll.session import checkpoint, release

GROUP = ("lang", "source")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRule:
    """A quality signal, the ratio ``count / per``, with an upper and optionally a lower bound.

    ``least_spread`` is a floor on the IQR, which matters when the quartiles are close together,
    such as for a signal that is zero for most documents.
    """

    name: str
    count: str
    per: str
    least_spread: float
    limits_low_values: bool = False

    @property
    def signal(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, limits_low_values=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("capitals", "n_capitals", "word_chars", 0.08),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", 0.08),
    QualityRule("doubled_words", "n_doubled_words", "n_words", 0.06),
)


def count_signals(docs: DataFrame) -> DataFrame:
    """Return each document's key, ``lang``, ``source`` and these counts (all 0 for empty text).

    - ``n_words`` and ``word_chars``: words and their total length in code points
    - ``n_symbols`` and ``n_capitals``: characters in ``SYMBOLS`` and uppercase letters
    - ``n_lines`` and ``n_dup_lines``: lines with a word, and those that duplicate an earlier one
    - ``n_repeat_words``: words covered by an eight-word window that occurs more than once
    - ``n_doubled_words``: words equal to the previous word
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = select_with_doc_key(docs, *GROUP).withColumns(
        {"words": split_words("text"), "lines": lines}
    )
    doubled_words = F.filter("words", lambda word, i: word == F.get("words", i - 1))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_doubled_words": F.size(doubled_words),
    }
    count_columns = (count.cast("bigint").alias(name) for name, count in counts.items())
    return tokenized.select(*DOC_KEY_COLUMNS, *GROUP, *count_columns)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows, skipping the sort when all window hashes are distinct."""
    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)

    def window_at(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def to_window_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", window_at(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before = F.get(windows, i - 1)
            after = F.get(windows, i + 1)
            return (window["words"] == before["words"]) | (
                window["words"] == after["words"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(repeat_starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(repeat_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(window_at(start)))
    exact_count = bind_once(
        bind_once(
            F.sort_array(F.transform(starts, to_window_struct)), find_repeat_starts
        ),
        count_covered_words,
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(starts), 0).otherwise(
        exact_count
    )


def sketch_signals(
    counts: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a storable, mergeable quantile sketch per language, source and ``rule``."""
    signals = F.create_map(
        *(expr for rule in rules for expr in (F.lit(rule.name), rule.signal))
    )
    unpivoted = counts.select(*GROUP, F.explode(signals).alias("rule", "signal"))
    return quantiles.build_sketch(unpivoted, [*GROUP, "rule"], "signal")


def compute_group_quartiles(sketches: DataFrame, min_documents: int) -> DataFrame:
    """Compute ``quartiles``, a map from rule to ``lower`` and ``upper``, per language and source.

    A group with fewer than ``min_documents`` documents falls back to its language's quartiles, and
    a language with too few falls back to the corpus-wide quartiles.
    """

    def quartiles_by(name: str, keys: list[str], min_count: int) -> DataFrame:
        quartiles = quantiles.compute_quantiles(sketches, keys, lower=0.25, upper=0.75)
        bounds = F.when(F.col("count") >= min_count, F.struct("lower", "upper"))
        return quartiles.select(*keys, bounds.alias(name))

    levels = quartiles_by("own", [*GROUP, "rule"], min_documents)
    levels = join_lookup(
        levels,
        quartiles_by("language", ["lang", "rule"], min_documents),
        ["lang", "rule"],
    )
    levels = join_lookup(levels, quartiles_by("corpus", ["rule"], 0), ["rule"])
    entries = F.collect_list(F.struct("rule", F.coalesce("own", "language", "corpus")))
    return levels.groupBy(*GROUP).agg(F.map_from_entries(entries).alias("quartiles"))


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return :func:`count_signals` per row, plus ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed`` covers the checks shared by all sources: fewer than ``min_words`` words
    (including null and empty texts), or more than ``max_repeat_percent`` of words in repeated
    windows. A rule is violated when its signal is more than ``iqr_multiplier`` IQRs beyond the
    nearer quartile; a value exactly at the threshold passes. A document is kept if it passes every
    check and rule. A null language or source forms its own group, and duplicate rows each count.
    """
    counts = checkpoint(count_signals(docs))
    sketches = checkpoint(sketch_signals(counts, rules))
    quartiles = checkpoint(compute_group_quartiles(sketches, min_documents))
    release(sketches)

    def name_if_violated(rule: QualityRule) -> Column:
        lower, upper = (
            F.col("quartiles")[rule.name][bound] for bound in ("lower", "upper")
        )
        margin = iqr_multiplier * F.greatest(upper - lower, F.lit(rule.least_spread))
        too_low = F.lit(rule.limits_low_values) & (rule.signal < lower - margin)
        return F.when(too_low | (rule.signal > upper + margin), rule.name)

    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    results = join_lookup(counts, quartiles, GROUP, "left").select(
        *counts.columns,
        ((F.col("n_words") < min_words) | is_repetitive).alias("base_failed"),
        F.array_compact(F.array(*map(name_if_violated, rules))).alias("broken_rules"),
    )
    return results.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def filter_by_rules(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the documents that :func:`evaluate_rules` marks as ``kept``."""
    return anti_join_docs(docs, evaluate_rules(docs, **kwargs).filter(~F.col("kept")))
