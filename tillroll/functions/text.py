"""Case- and accent-insensitive text comparison. Padding is significant unless trimmed."""

from __future__ import annotations

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))
# Letter variants that Unicode does not decompose into a base letter plus an accent.
_LETTER_VARIANTS = {"đ": "d", "ħ": "h", "ł": "l", "ø": "o", "ς": "σ"}


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented lowercase Latin, Greek or Cyrillic letter to its base letter."""
    base_letters = dict(_LETTER_VARIANTS)
    for letter in map(chr, chain(range(0x00C0, 0x0530), range(0x1E00, 0x2000))):
        base, *accents = unicodedata.normalize("NFD", letter)
        if accents and letter.islower():
            base_letters[letter] = _LETTER_VARIANTS.get(base, base)
    return base_letters


_BASE_LETTER_MAP = _build_base_letter_map()
_ACCENTED_CHARS = "".join(_BASE_LETTER_MAP) + _COMBINING_ACCENTS
_BASE_CHARS = "".join(_BASE_LETTER_MAP.values())


def fold(text: Column | str) -> Column:
    """Build a case- and accent-insensitive comparison key.

    The key is a plain string rather than a collated one, so grouping and joining on it stay
    hash-based. ASCII text, by far the most common case, is only lowercased.
    """
    lowered = F.lower(text)
    unaccented = F.replace(
        F.translate(lowered, _ACCENTED_CHARS, _BASE_CHARS), F.lit("ß"), F.lit("ss")
    )
    return F.when(F.octet_length(text) == F.length(text), lowered).otherwise(unaccented)


def fold_in_sql(text: str) -> str:
    """Return SQL that applies the equivalent of :func:`fold` to a SQL expression."""
    unaccented = f"replace(translate(lower({text}), '{_ACCENTED_CHARS}', '{_BASE_CHARS}'), 'ß', 'ss')"
    return f"if(octet_length({text}) = length({text}), lower({text}), {unaccented})"


def match_key(text: Column | str) -> Column:
    """Trim leading and trailing spaces, then apply :func:`fold`."""
    return fold(F.trim(text))


def normalised(text: Column | str) -> Column:
    """Trim spaces and lowercase the text, preserving accents and tabs."""
    return F.lower(F.trim(text))


def matches_label(text: Column | str, label: str) -> Column:
    """Check whether text equals the ASCII ``label``, ignoring case and accents. False for null."""
    return fold(text).eqNullSafe(label.lower())


def is_missing(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))
