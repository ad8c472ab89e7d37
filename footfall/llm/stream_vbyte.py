"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit integers in one to four bytes each.

Lengths are stored separately from the data as 2-bit codes, four per control byte. A lookup table
maps each control byte to a mask of the bytes stored, out of the sixteen in its four integers.
Encoding and decoding are then a table lookup and a masked copy, with no per-integer branching.
"""

from __future__ import annotations

import numpy as np

_LENGTH_CODES = (np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _LENGTH_CODES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for bits in (8, 16, 24):
        codes[: len(values)] += values >= 1 << bits
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8)[_stored_byte_indices(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of :func:`encode`."""
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[_stored_byte_indices(control, count)] = data
    return values


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
