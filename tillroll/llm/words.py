"""Tokenization and hashing of words and n-grams, for Spark columns and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.batches import sizes_to_offsets, expand_ranges, offsets_to_row_indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_BYTES = [0x20, *range(0x09, 0x0E)]
_SPARK_HASH_SEED = 42
_BLOCK_CHARS = 1_024
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), func)[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def extract_substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Extract the substring for each ``[start, end)`` span of zero-based code point offsets.

    Spark locates a code point by scanning from the start of the string. The text is split into
    blocks first to avoid quadratic time when extracting many spans from one long text.
    """

    def extract_from_blocks(blocks: Column) -> Column:
        def extract_span(start: Column, end: Column) -> Column:
            first_block, last_block = (
                (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            block_text = F.concat_ws(
                "", F.slice(blocks, first_block + 1, last_block - first_block + 1)
            )
            return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)

        return F.zip_with(starts, ends, extract_span)

    return bind_once(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0),
        extract_from_blocks,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each string, matching Spark's ``xxhash64``."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = map(xxhash.xxh64_intdigest, encoded, repeat(_SPARK_HASH_SEED))
    return np.fromiter(digests, np.uint64, len(encoded)).view(np.int64)


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and each text's word offsets. Texts must be non-null.

    Words are hashed directly from the buffer, eight bytes at a time. This is several times faster
    than extracting them for :func:`hash_words`, but the hashes do not match Spark's.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    text_offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[offsets] & _BYTE_PREFIX_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return _mix_hashes(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    long_word_indices, chunk_indices = expand_ranges(
        np.ones_like(long_words), (lengths[long_words] + 7) // 8
    )
    word_indices = long_words[long_word_indices]
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + 8 * chunk_indices,
            lengths[word_indices] - 8 * chunk_indices,
        ),
    )
    hashes[long_words] = _mix_hashes(hashes[long_words])
    return hashes.view(np.int64), np.searchsorted(starts, text_offsets)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to ``values`` in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def ngram_hash(hash_columns: Sequence[str]) -> Column:
    """Combine word hash columns by rotating each left by its position and XORing the results."""
    rotated = (
        F.shiftleft(column, position).bitwiseOR(
            F.shiftrightunsigned(column, -position % 64)
        )
        for position, column in enumerate(hash_columns)
    )
    return reduce(lambda acc, word_hash: acc.bitwiseXOR(word_hash), rotated)


def sliding_ngram_hashes(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Compute :func:`ngram_hash` of the words at ascending ``offsets`` in each sliding window."""
    count = max(len(word_hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        hashes = word_hashes[offset : offset + count].view(np.uint64)
        combined ^= (hashes << (offset % 64)) | (hashes >> (-offset % 64))
    return combined.view(np.int64)


class EncodedWords:
    """Dictionary-encoded words for a batch of texts, where ``codes`` index into ``spellings``.

    Expensive operations run once per distinct word and are mapped back to occurrences by indexing.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = _is_non_empty(encoded.dictionary)[codes]
        self.spellings: pa.Array = encoded.dictionary
        self.codes: np.ndarray = codes[is_word]
        self.bounds: np.ndarray = sizes_to_offsets(is_word)[
            sizes_to_offsets(tokens.value_lengths().to_numpy())
        ]


class NormalizedWords:
    """Hashes (``keys``) of a batch's words after lowercasing and stripping punctuation.

    Words with no letters or digits, such as comment markers, are dropped.
    """

    def __init__(self, texts: pa.Array):
        words = EncodedWords(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.spellings), r"[^\pL\pM\pN]+", ""
        )
        self._texts = texts
        self._all_bounds = words.bounds
        self._stays = _is_non_empty(normalized)[words.codes]
        self.keys: np.ndarray = hash_words(normalized)[words.codes[self._stays]]
        self.bounds: np.ndarray = sizes_to_offsets(self._stays)[words.bounds]
        self.rows: np.ndarray = offsets_to_row_indices(self.bounds)

    def keys_of(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at ``row``."""
        return self.keys[self.bounds[row] : self.bounds[row + 1]]

    def within_one_text(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Filter ``starts`` to windows of ``window_size`` words that do not cross a text boundary."""
        return starts[self.rows[starts] == self.rows[starts + window_size - 1]]

    def spans_of(self, row: int) -> np.ndarray:
        """Return zero-based ``[start, end)`` code point offsets for each word of one text."""
        in_word = ~np.isin(to_code_points(self._texts[row].as_py()), _WHITESPACE_BYTES)
        spans = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(
            -1, 2
        )
        return spans[self._stays[self._all_bounds[row] : self._all_bounds[row + 1]]]


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _is_non_empty(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy() > 0
