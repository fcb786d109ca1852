"""Word-based language identification with backoff to character n-grams.

Implements the method of Jauhiainen, Linden and Jauhiainen (2016). A word seen in any language is
scored by its log frequency in each language. An out-of-vocabulary word gets the mean score of its
longest character n-grams seen in any language. The model is trained on a bounded sample and sent to
every task, so prediction is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    sizes_to_offsets,
    batch_to_columns,
    expand_ranges,
    map_texts,
    offsets_to_row_indices,
)
from tillroll.llm.bounded import lottery, select_within_budget
from tillroll.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_with_doc_key,
    semi_join_docs,
)
from tillroll.llm.words import (
    EncodedWords,
    to_code_points,
    hash_words,
    sliding_ngram_hashes,
)
from tillroll.operators.joins import join_lookup
from tillroll.session import checkpoint, release

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# The log10 frequency assigned to a language for a feature seen only in other languages.
UNSEEN_LOG_PROB = -7.0

_WHOLE_WORD = 0


def _extract_alphabetic_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased runs of letters and the index of each run's source token."""
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    has_letter = pc.match_substring_regex(parts.flatten(), r"\pL")
    token_indices = pc.list_parent_indices(parts).filter(has_letter).to_numpy()
    return parts.flatten().filter(has_letter), token_indices


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and word indices for whole words or their character n-grams of ``length``.

    For n-grams of two or more characters, each word is padded with a space on both sides.
    """
    if length == _WHOLE_WORD or not len(words):
        return hash_words(words), np.arange(len(words))
    padding = " " if length > 1 else ""
    code_points = to_code_points(
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    codes, alphabet = pd.factorize(code_points)
    keys = sliding_ngram_hashes(
        hash_words(pa.array(map(chr, alphabet)))[codes], range(length)
    )
    word_indices = offsets_to_row_indices(
        sizes_to_offsets(pc.utf8_length(words).to_numpy() + 2 * len(padding))
    )
    within_word = np.flatnonzero(
        word_indices[: len(keys)] == word_indices[length - 1 :]
    )
    # Invert the keys so that a character unigram does not collide with the same one-letter word.
    return ~keys[within_word], word_indices[within_word]


@dataclass(frozen=True)
class LanguageModel:
    """A sparse mapping from feature keys to per-language entries, with offsets in ``bounds``.

    An entry's ``gain`` is the feature's log10 frequency in that ``language`` minus
    ``UNSEEN_LOG_PROB``.
    """

    languages: list[str]
    longest_ngram: int
    keys: pd.Index
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix of scores relative to ``UNSEEN_LOG_PROB``."""
        gains = np.zeros((len(self.languages), len(words)), np.float32)
        unscored = np.arange(len(words))
        for length in (_WHOLE_WORD, *range(self.longest_ngram, 0, -1)):
            keys, word_indices = _extract_features(words.take(unscored), length)
            key_indices = self.keys.get_indexer(keys)
            key_indices, word_indices = (
                key_indices[key_indices >= 0],
                word_indices[key_indices >= 0],
            )
            match_counts = np.bincount(word_indices, minlength=len(unscored))
            features, entries = expand_ranges(
                self.bounds[key_indices], self.bounds[key_indices + 1]
            )
            flat_indices = (
                self.language[entries] * len(words) + unscored[word_indices[features]]
            )
            contributions = (
                self.gain[entries] / match_counts[word_indices[features]]
            ).astype(np.float32)
            np.add.at(gains.ravel(), flat_indices, contributions)
            unscored = unscored[match_counts == 0]
        return gains


def train(
    docs: DataFrame, training_chars: int = 8_000_000, longest_ngram: int = 5
) -> LanguageModel:
    """Train on a sample of whole texts with a non-null ``lang``, without pruning features.

    The sample has at most ``training_chars`` characters, which bounds the model size. Each language
    gets a roughly equal share, or all of its text if that is less. Duplicate texts count once.
    """
    sample = _draw_balanced_sample(
        docs.where(F.col("lang").isNotNull()), training_chars
    )

    def count_features(batch: pa.RecordBatch) -> dict:
        chunks = []
        for language in batch["lang"].unique():
            words = EncodedWords(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            alpha_words, token_indices = _extract_alphabetic_words(words.spellings)
            word_counts = np.bincount(words.codes, minlength=len(words.spellings))[
                token_indices
            ]
            for length in range(_WHOLE_WORD, longest_ngram + 1):
                keys, word_indices = _extract_features(alpha_words, length)
                codes, keys = pd.factorize(keys)
                labels = np.full(len(keys), language.as_py(), object), np.full(
                    len(keys), length
                )
                chunks.append(
                    (*labels, keys, np.bincount(codes, word_counts[word_indices]))
                )
        return dict(
            zip(("lang", "length", "key", "count"), map(np.concatenate, zip(*chunks)))
        )

    partial_counts = map_texts(
        sample, count_features, "lang string, length int, key bigint, count double"
    )
    feature_counts = partial_counts.groupBy("key", "lang", "length").agg(
        F.sum("count").alias("count")
    )
    features = feature_counts.toArrow().sort_by("key").to_pandas()
    language_ids, languages = pd.factorize(features["lang"], sort=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} different values.")
    totals = features.groupby([language_ids, "length"])["count"].transform("sum")
    gain = np.log10((features["count"] / totals).to_numpy()) - UNSEEN_LOG_PROB
    keys, sizes = np.unique(features["key"], return_counts=True)
    return LanguageModel(
        list(languages),
        longest_ngram,
        pd.Index(keys),
        sizes_to_offsets(sizes),
        language_ids,
        gain.clip(0),
    )


def _draw_balanced_sample(labelled_docs: DataFrame, max_chars: int) -> DataFrame:
    lang = F.col("lang").cast("string")
    doc_lengths = select_with_doc_key(labelled_docs, lang).withColumn(
        "chars", F.length("text")
    )
    texts = checkpoint(
        doc_lengths.where(F.col("chars").between(1, max_chars))
        .groupBy("lang", "text_hash", "chars")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    totals = texts.groupBy("lang").agg(F.sum("chars").alias("lang_chars"))
    priority = lottery("text_hash") / F.col("lang_chars")
    selected = select_within_budget(
        join_lookup(texts, totals, ["lang"]), priority, max_chars, F.col("chars")
    )
    sample = (
        semi_join_docs(labelled_docs, selected.select(*DOC_KEY_COLUMNS))
        .select(lang, "text")
        .distinct()
    )
    release(texts)
    return sample


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang_pred`` and a confidence ``score`` from 0 to 1 using only each row's text.

    The score is the top language's normalized likelihood, with n words weighted as sqrt(n)
    observations because words are not independent. Ties are broken by language name. Texts with no
    letters, or all texts if the model has no languages, get ``und`` with a score of 0.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(batch: pa.RecordBatch) -> dict:
        words = EncodedWords(batch["text"])
        alpha_words, token_indices = _extract_alphabetic_words(words.spellings)
        rows = offsets_to_row_indices(words.bounds)

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            token_sums = np.bincount(token_indices, word_values, len(words.spellings))
            return np.bincount(rows, token_sums[words.codes], len(batch))

        n_words = sum_by_text(np.ones(len(alpha_words)))
        predicted = np.full(len(batch), -1)
        score = np.zeros(len(batch))
        if model.languages:
            has_words = n_words > 0
            gains = np.array(
                [sum_by_text(row) for row in model.word_gains(alpha_words)]
            )[:, has_words]
            log_ratios = (gains - gains.max(axis=0)) / np.sqrt(n_words[has_words])
            predicted[has_words], score[has_words] = gains.argmax(axis=0), 1 / (
                10**log_ratios
            ).sum(axis=0)
        return batch_to_columns(batch) | {
            "lang_pred": labels[predicted],
            "score": score,
        }

    schema = f"{DOC_KEY_SCHEMA}, lang_pred string, score double"
    return map_texts(select_with_doc_key(docs), predict, schema)
