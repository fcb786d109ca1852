"""Find candidate secrets and extract features that distinguish real ones from false positives."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARS = 60
CONTEXT_WORDS = 3

# Each pattern captures the candidate and works in both Python and RE2. Earlier ones take precedence.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([\w+/][\w+/=\s]{14,}[\w+/=])",
    "url_password": r"://[^\s:/@]+:([^\s/@]+)@",
    "assignment": (
        r"(?i:password|passwd|pwd|secret|token|key|credentials?)[\"']?[ \t]*[:=][ \t]*[\"']?"
        r"([^\s\"',;]{5,}[^\s\"',;.])"
    ),
    "opaque_string": r"([A-Za-z0-9_+/-]{16,}(?:\.[A-Za-z0-9_-]{16,})*={0,2})",
}

_BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.ascii_letters + string.digits

# Publicly documented token formats: prefix, then alphabet and length of the random part.
TOKEN_FORMATS = (
    ("AKIA", _BASE32, 16),
    ("ASIA", _BASE32, 16),
    ("AIza", BASE62 + "_-", 35),
    ("ghp_", BASE62, 36),
    ("glpat-", BASE62, 20),
    ("npm_", BASE62, 36),
    ("sk_live_", BASE62, 24),
    ("xoxb-", BASE62 + "-", 48),
)

# Common words in placeholders and code identifiers, included in every dictionary.
_CODE_WORDS = (
    """access account api auth change client config data default dummy env example fake
file get here insert key name none null password path private redacted replace request sample secret
service set test todo token user value your""".split()
)
_LONGEST_DICTIONARY_WORD = 16
_MIN_CUE_FINDINGS = 10

FEATURES = (
    "length",
    "entropy",
    "digit_share",
    "capital_share",
    "lower_case_share",
    "class_transitions",
    "unfamiliar_transitions",
    "dictionary_coverage",
    "word_before",
    "most_suspect_neighbour",
    "least_suspect_neighbour",
    "most_suspect_path_part",
    "least_suspect_path_part",
    "has_token_shape",
)


class Finding(NamedTuple):
    """A candidate secret with its surrounding context and document path."""

    value: str
    before: str
    after: str
    path: str

    @classmethod
    def at(cls, text: str, start: int, end: int, path: str) -> Finding:
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        return cls(text[start:end], before, after, path)


def find_candidates(
    text: str, kinds: Iterable[str] = PATTERNS
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each candidate secret. Spans never overlap."""
    matched_mask = bytearray(len(text))
    for kind in kinds:
        for match in re.finditer(PATTERNS[kind], text, re.ASCII):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                yield kind, start, end


def _matches_token_format(value: str) -> bool:
    return any(
        value[:-length] == prefix and set(value[-length:]) <= set(alphabet)
        for prefix, alphabet, length in TOKEN_FORMATS
    )


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _get_context_words(finding: Finding) -> list[str]:
    return (
        _words(finding.before)[-CONTEXT_WORDS:] + _words(finding.after)[:CONTEXT_WORDS]
    )


def _compute_log_odds(
    word_lists: Iterable[list[str]], labels: Sequence[bool]
) -> dict[str, float]:
    """Compute each frequent word's smoothed log odds of occurring with a real secret."""
    counts_by_label = {True: Counter(), False: Counter()}
    for words, label in zip(word_lists, labels):
        counts_by_label[label].update(set(words))
    return {
        word: math.log(
            (counts_by_label[True][word] + 5) / (counts_by_label[False][word] + 5)
        )
        for word, count in (counts_by_label[True] + counts_by_label[False]).items()
        if count >= _MIN_CUE_FINDINGS
    }


class Lexicon:
    """A dictionary and log odds for context and path words, learned from labelled findings."""

    def __init__(self, findings: Sequence[Finding], labels: Sequence[bool]):
        context_words = (
            word for f in findings for word in _words(f"{f.before} {f.after}")
        )
        self._dictionary = {
            w for w in context_words if 3 <= len(w) <= _LONGEST_DICTIONARY_WORD
        }
        self._dictionary.update(_CODE_WORDS)
        self._transitions = {
            bigram for word in self._dictionary for bigram in pairwise(word)
        }
        self._neighbour_odds = _compute_log_odds(
            map(_get_context_words, findings), labels
        )
        self._path_odds = _compute_log_odds(
            (_words(finding.path) for finding in findings), labels
        )

    def features(self, finding: Finding) -> list[float]:
        """Return the finding's feature vector in ``FEATURES`` order."""
        value = finding.value
        lowercase = finding.value.lower()
        length = max(len(value), 1)
        char_classes = [c.isdigit() + 2 * c.isupper() + 3 * c.islower() for c in value]
        preceding_odds = [
            self._neighbour_odds.get(word, 0.0) for word in _words(finding.before)
        ] or [0.0]
        context_odds = [
            self._neighbour_odds.get(word, 0.0) for word in _get_context_words(finding)
        ] or [0.0]
        path_odds = [
            self._path_odds.get(word, 0.0) for word in _words(finding.path)
        ] or [0.0]
        return [
            float(len(value)),
            math.fsum(
                n / length * math.log2(length / n) for n in Counter(value).values()
            ),
            *(char_classes.count(char_class) / length for char_class in (1, 2, 3)),
            sum(a != b for a, b in pairwise(char_classes)) / length,
            sum(bigram not in self._transitions for bigram in pairwise(lowercase))
            / length,
            self._covered(lowercase) / length,
            preceding_odds[-1],
            max(context_odds),
            min(context_odds),
            max(path_odds),
            min(path_odds),
            float(_matches_token_format(value)),
        ]

    def _covered(self, value: str) -> int:
        """Count the characters covered by at least one dictionary word."""
        num_covered = covered_end = 0
        for start in range(len(value)):
            max_end = min(start + _LONGEST_DICTIONARY_WORD, len(value))
            for end in range(max_end, max(covered_end, start + 2), -1):
                if value[start:end] in self._dictionary:
                    num_covered = num_covered + end - max(start, covered_end)
                    covered_end = end
                    break
        return num_covered
