"""Detect license texts and notices in documents.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) and stored in an
inverted index. Every word n-gram in a document is looked up in the index. For templates with enough
hits, a banded local alignment determines the coverage and span of the match. The index is limited
in size and sent to every task, so the scan is a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillroll.llm.batches import sizes_to_offsets, expand_ranges, groups, map_texts
from tillroll.llm.documents import DOC_KEY_SCHEMA, select_with_doc_key, get_doc_key
from tillroll.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from tillroll.llm.words import NormalizedWords, sliding_ngram_hashes

MAX_TEMPLATE_WORDS = 2_000_000
MATCH_SCORE, EDIT_SCORE = 2, -1


class Alignment(NamedTuple):
    """An alignment of ``matched`` template words, spanning document words ``first`` to ``last``."""

    score: int
    matched: int
    first: int
    last: int


def winnow(keys: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the sliding-window minima. A shorter input forms a single window."""
    windows = sliding_window_view(keys, min(window, len(keys)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(
    template: Sequence[int], words: Sequence[int], offset: int, band: int
) -> Alignment:
    """Find the best local alignment with template word i within ``band`` of word i + ``offset``."""
    best, prev_row = Alignment(0, 0, 0, 0), {}
    for centre, template_word in enumerate(template, offset):
        row = {}
        for position in range(
            max(centre - band, 0), min(centre + band + 1, len(words))
        ):
            diagonal = prev_row.get(position - 1)
            predecessors = filter(
                None, (diagonal, prev_row.get(position), row.get(position - 1))
            )
            score, matched, first = max(predecessors, default=(0, 0, 0))
            cell = (score + EDIT_SCORE, matched, first)
            if words[position] == template_word:
                score, matched, first = diagonal or (0, 0, position)
                cell = max(cell, (score + MATCH_SCORE, matched + 1, first))
            if cell[0] > 0:
                row[position] = cell
            if cell[:2] > best[:2]:
                best = Alignment(*cell, position)
        prev_row = row
    return best


class LicenseIndex:
    """License templates with an inverted fingerprint index and match thresholds.

    A fingerprint is the hash of ``ngram_size`` words, and one in every ``window`` consecutive
    hashes is indexed. A document is aligned with a template if it contains at least
    ``min_hit_ratio`` of the template's fingerprints, allowing up to ``max_band`` inserted or
    deleted words. A match must cover at least ``min_coverage`` of its template. Notices of up to
    ``max_notice_words`` words need full coverage, because a single word can distinguish licenses.
    """

    def __init__(
        self,
        templates: Iterable[LicenseTemplate] = COMMON_LICENSES,
        ngram_size: int = 3,
        window: int = 4,
        min_hit_ratio: float = 0.2,
        max_band: int = 32,
        min_coverage: float = 0.75,
        max_notice_words: int = 15,
    ):
        self.templates = list(templates)
        self._max_band = max_band
        self._words = NormalizedWords(
            pa.array([text or "" for _, text in self.templates], pa.string())
        )
        if len(self._words.keys) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time."
            )
        self.lengths = np.diff(self._words.bounds)
        is_notice = self.lengths <= max_notice_words
        self._needed_words = np.where(
            is_notice, self.lengths, min_coverage * self.lengths
        )
        self._grams = sorted(
            {min(ngram_size, length) for length in self.lengths.tolist()} - {0}
        )

        postings = []
        for template_id in np.flatnonzero(self.lengths):
            keys = self._words.keys_of(template_id)
            keys = sliding_ngram_hashes(keys, range(min(ngram_size, len(keys))))
            postings += [
                (keys[position], template_id, position)
                for position in winnow(keys, window)
            ]
        keys, self._template, self._place = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T
        )
        fingerprints, sizes = np.unique(keys, return_counts=True)
        self._fingerprints = pd.Index(fingerprints)
        self._postings = sizes_to_offsets(sizes)
        self._needed_hits = min_hit_ratio * np.bincount(self._template)

    def hits(
        self, words: NormalizedWords
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the row, word positions and index entries for each text with fingerprint hits."""
        chunks = [np.empty((0, 2), np.int64)]
        for ngram_size in self._grams:
            entries = self._fingerprints.get_indexer(
                sliding_ngram_hashes(words.keys, range(ngram_size))
            )
            starts = words.within_one_text(np.flatnonzero(entries >= 0), ngram_size)
            chunks.append(np.column_stack([starts, entries[starts]]))
        starts, entries = np.concatenate(chunks).T
        for row, row_hits in groups(words.rows[starts]):
            yield row, starts[row_hits] - words.bounds[row], entries[row_hits]

    def matches(
        self, keys: np.ndarray, positions: np.ndarray, entries: np.ndarray
    ) -> Iterator[tuple[int, Alignment]]:
        """Yield the template matches in one text, keeping the highest score where they overlap."""
        hit_indices, posting_indices = expand_ranges(
            self._postings[entries], self._postings[entries + 1]
        )
        template_ids = self._template[posting_indices]
        offsets = positions[hit_indices] - self._place[posting_indices]
        candidates, hit_counts = np.unique(
            self._template[np.unique(posting_indices)], return_counts=True
        )
        candidates = candidates[hit_counts >= self._needed_hits[candidates]]
        words = keys.tolist() if len(candidates) else []
        all_matches = [
            (template_id, alignment)
            for template_id in candidates
            for alignment in self._occurrences(
                template_id, words, offsets[template_ids == template_id]
            )
        ]
        is_covered = np.zeros(len(keys), bool)
        for template_id, alignment in sorted(all_matches, key=self._precedence):
            span = is_covered[alignment.first : alignment.last + 1]
            if not span.any():
                span[:] = True
                yield template_id, alignment

    def _precedence(self, match: tuple[int, Alignment]) -> tuple:
        template_id, alignment = match
        return -alignment.score, self.lengths[template_id], template_id, alignment.first

    def _occurrences(
        self, template_id: int, words: list[int], offsets: np.ndarray
    ) -> set[Alignment]:
        template_words = self._words.keys_of(template_id).tolist()
        min_matched = self._needed_words[template_id]
        band = min(math.ceil(len(template_words) / 4), self._max_band)
        word_counts = Counter(template_words)
        alignments = set()
        for offset in np.unique(offsets).tolist():
            band_words = words[
                max(offset - band, 0) : offset + len(template_words) + band
            ]
            if (word_counts & Counter(band_words)).total() >= min_matched:
                alignments.add(align(template_words, words, offset, band))
        return {
            alignment for alignment in alignments if alignment.matched >= min_matched
        }


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Return one row per license match in each document, using ``COMMON_LICENSES`` by default.

    Each row has the document key, ``license``, ``matched_words``, ``template_words``, their ratio
    ``coverage``, and the span from ``start`` to ``end`` as zero-based code point offsets. Matching
    ignores case, punctuation, line breaks and comment markers. Ties between overlapping matches go
    to the shorter template, then the earlier one. Null and empty texts and templates never match,
    and duplicate rows are reported separately.
    """
    index = index or LicenseIndex()

    def scan_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        words = NormalizedWords(batch["text"])
        for row, positions, entries in index.hits(words):
            matches = list(index.matches(words.keys_of(row), positions, entries))
            spans = words.spans_of(row) if matches else None
            for template_id, alignment in matches:
                yield get_doc_key(batch, row) | {
                    "license": index.templates[template_id].license,
                    "coverage": alignment.matched / index.lengths[template_id],
                    "matched_words": alignment.matched,
                    "template_words": index.lengths[template_id],
                    "start": spans[alignment.first, 0],
                    "end": spans[alignment.last, 1],
                }

    return map_texts(
        select_with_doc_key(docs),
        scan_batch,
        f"{DOC_KEY_SCHEMA}, license string, coverage double, matched_words int, "
        "template_words int, start int, end int",
    )
