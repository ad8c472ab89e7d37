"""Document-level features for detecting low-quality text in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from footfall.llm.ragged import Ragged, run_offsets, slice_by_weight
from footfall.llm.shingles import find_runs, hash_spans, hash_windows

FEATURES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "capitals",
    "digits",
    "pauses",
    "exclamations",
    "symbols",
    "capitalised_words",
    "words_starting_oddly",
    "words_ending_oddly",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)

_CHUNK_BYTES = 1 << 20
# Smooth the ratios with this many extra plain words, so very short texts are not outliers.
_PADDING_WORDS = 10

# Byte classes. Unlisted bytes, including all non-ASCII bytes, count as lowercase letters.
_LETTER, _CAPITAL, _PAUSE, _DIGIT, _EXCLAMATION, _SYMBOL, _SPACE = range(7)
_CLASS_OF_BYTE = np.full(256, _LETTER, np.uint8)
_CLASS_OF_BYTE[list(string.punctuation.encode())] = _SYMBOL
_CLASS_OF_BYTE[list(string.ascii_uppercase.encode())] = _CAPITAL
_CLASS_OF_BYTE[list(b".,;:'\"()-")] = _PAUSE
_CLASS_OF_BYTE[list(string.digits.encode())] = _DIGIT
_CLASS_OF_BYTE[list(b"!?")] = _EXCLAMATION
_CLASS_OF_BYTE[list(string.whitespace.encode())] = _SPACE


def text_features(text: Column) -> Column:
    """Return an array column of features in ``FEATURES`` order. Null text is treated as empty."""
    return arrow_udf(_compute_features, "array<float>")(coalesce(text, lit("")))


def describe(texts: pa.Array) -> np.ndarray:
    """Compute the feature matrix, with one row per text."""
    raw = Ragged.of_bytes(texts)
    classes = _CLASS_OF_BYTE[raw.values]
    starts, lengths = find_runs(raw.with_values(classes != _SPACE))
    words = starts.with_values(hash_spans(raw.values, starts.values, lengths))
    line_starts, line_lengths = find_runs(raw.with_values(raw.values != ord("\n")))
    lines = line_starts.with_values(
        hash_spans(raw.values, line_starts.values, line_lengths)
    )
    n_bytes = raw.lengths + 6 * _PADDING_WORDS
    n_words = words.lengths + _PADDING_WORDS

    first_class = classes[starts.values]
    last_class = classes[starts.values + lengths - 1]
    is_repeat = (words.values == np.roll(words.values, 1)) & (words.positions() > 0)
    word_flags = (
        first_class == _CAPITAL,
        first_class > _PAUSE,
        last_class > _PAUSE,
        is_repeat,
    )
    byte_classes = (_CAPITAL, _DIGIT, _PAUSE, _EXCLAMATION, _SYMBOL)
    length_stats = [n_words, n_bytes / n_words, n_words / (lines.lengths + 1)]
    ratios = [
        *(
            raw.with_values(classes == byte_class).sums() / n_bytes
            for byte_class in byte_classes
        ),
        *(words.with_values(flags).sums() / n_words for flags in word_flags),
        _count_duplicates(words) / n_words,
        _count_duplicates(hash_windows(words, 3)) / n_words,
        _count_duplicates(lines) / (lines.lengths + 3),
    ]
    return np.column_stack([*np.log(length_stats), *np.sqrt(ratios)]).astype(np.float32)


def _compute_features(texts: pa.Array) -> pa.Array:
    parts = slice_by_weight(Ragged.of_bytes(texts).lengths + 16, _CHUNK_BYTES)
    values = np.concatenate(
        [np.empty(0, np.float32), *(describe(texts[p]).ravel() for p in parts)]
    )
    return Ragged(values, len(FEATURES) * np.arange(len(texts) + 1)).to_lists()


def _count_duplicates(hashes: Ragged) -> np.ndarray:
    """Count the values in each row that duplicate an earlier one. Supports up to 2^17 rows."""
    row_ids = hashes.row_numbers()
    packed = np.sort(row_ids.astype(np.uint64) << 47 | hashes.values >> 17)
    return hashes.lengths - np.bincount(
        row_ids[run_offsets(packed)[:-1]], minlength=len(hashes)
    )
