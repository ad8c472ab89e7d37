"""Vectorized word and character tokenization, and 64-bit shingle hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.ragged import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def find_runs(mask: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the flat start indices (grouped by row) and lengths of each row's runs of True."""
    flags = mask.values
    extends = np.zeros(len(flags) + 1, bool)
    extends[1:-1] = flags[1:] & flags[:-1]
    extends[mask.offsets] = False
    starts = np.flatnonzero(flags & ~extends[:-1])
    ends = np.flatnonzero(flags & ~extends[1:])
    return Ragged(starts, np.searchsorted(starts, mask.offsets)), ends + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]) ^ mix64(remaining)
        )

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_block(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def word_hashes(texts: pa.Array) -> Ragged:
    """Hash each whitespace-delimited word, ignoring ASCII case."""
    raw = Ragged.of_bytes(pc.ascii_lower(texts))
    starts, lengths = find_runs(raw.with_values(~is_space(raw.values)))
    return starts.with_values(hash_spans(raw.values, starts.values, lengths))


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32 = Ragged.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(utf32, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def hash_windows(tokens: Ragged, width: int) -> Ragged:
    """Hash every sliding window of ``width`` tokens in each row, in order."""
    values = tokens.values.astype(np.uint64, copy=False)
    n_windows = max(len(values) - width + 1, 0)
    hashes = values[:n_windows] * GOLDEN_RATIO_64
    for shift in range(1, width):
        hashes += values[shift : shift + n_windows]
        hashes *= GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    hashes *= _MIX_MULTIPLIERS[0]
    hashes ^= hashes >> 32
    lengths = np.maximum(tokens.lengths - width + 1, 0)
    within_row = np.ones(len(values), bool)
    within_row[
        concat_ranges(tokens.offsets[:-1] + lengths, tokens.lengths - lengths)
    ] = False
    return Ragged.of_lengths(hashes[within_row[:n_windows]], lengths)


def shingles(tokens: Ragged, width: int) -> Ragged:
    """Apply :func:`hash_windows`, padding short or empty rows to produce a single shingle."""
    pad_lengths = np.maximum(width - tokens.lengths, 0)
    if pad_lengths.any():
        padded = np.insert(
            tokens.values, np.repeat(tokens.offsets[1:], pad_lengths), 0xFFFFFFFF
        )
        tokens = Ragged.of_lengths(padded, tokens.lengths + pad_lengths)
    return hash_windows(tokens, width)
