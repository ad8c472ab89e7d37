"""MinHash signatures, LSH banding and exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from footfall.llm.ragged import Ragged, concat_ranges, run_offsets, slice_by_weight
from footfall.llm.shingles import GOLDEN_RATIO_64, mix64

# The low bits of a band key hold the band index, and a bitmask of bands fits in one long.
BAND_MASK = 63

_EMPTY_BIN = 0xFFFFFFFF
_SHINGLES_IN_CACHE = 1 << 17
_WORDS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class Banding:
    """MinHash LSH with ``bands`` bands of ``rows`` values. Sets collide if a whole band matches."""

    bands: int
    rows: int

    def __post_init__(self):
        if not (1 <= self.bands <= BAND_MASK and self.rows >= 1):
            raise ValueError(f"need 1 to {BAND_MASK} bands of at least one row")

    @classmethod
    def for_recall(
        cls, threshold: float, max_miss_rate: float, max_bands: int
    ) -> Banding:
        """Return the most selective banding within ``max_miss_rate`` for pairs at ``threshold``."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        for rows in range(16, 0, -1):
            for bands in range(1, max_bands + 1):
                if cls(bands, rows).miss_chance(threshold) <= max_miss_rate:
                    return cls(bands, rows)
        raise ValueError(f"{max_bands} bands cannot reach that recall at {threshold}")

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity do not collide in any band."""
        return (1 - similarity**self.rows) ** self.bands

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute a row of 32-bit MinHash values for each non-empty set of hashes."""
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        minima = np.empty((len(multipliers), len(sets)), np.uint32)
        for batch in slice_by_weight(sets.lengths, _SHINGLES_IN_CACHE):
            begin = sets.offsets[batch.start]
            end = sets.offsets[batch.stop]
            # Odd multipliers permute the odd numbers. Zero would be the minimum under all of them.
            values = sets.values[begin:end].astype(np.uint32) | 1
            starts = sets.offsets[batch] - begin
            permuted = np.empty_like(values)
            for multiplier, row in zip(multipliers, minima[:, batch]):
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts, out=row
                )
        return np.ascontiguousarray(minima.T)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute a row of band keys for each signature."""
        keys = np.zeros((len(signatures), self.bands), np.uint64)
        for row in range(self.rows):
            keys = keys * GOLDEN_RATIO_64 + signatures[:, row :: self.rows]
        return (mix64(keys).view(np.int64) & ~BAND_MASK) | np.arange(self.bands)


class BinnedBanding(Banding):
    """Banding with one-permutation hashing, which costs O(1) per shingle at any signature length.

    Each hash is assigned to one bin, and the signature is the per-bin minima (Li, Owen and Zhang,
    2012). Densification fills each empty bin from the first non-empty bin in its own probe sequence
    (Shrivastava, 2017). Values match as often as in standard MinHash, but are not fully
    independent of each other.
    """

    def signatures(self, sets: Ragged) -> np.ndarray:
        bins = self.bands * self.rows
        slots = ((sets.values >> 32) * bins >> 32).view(np.int64)
        slots += np.repeat(bins * np.arange(len(sets)), sets.lengths)
        raw_minima = np.full(bins * len(sets), _EMPTY_BIN, np.uint32)
        np.minimum.at(raw_minima, slots, sets.values.astype(np.uint32) >> 1)
        minima = raw_minima.copy()
        empty_slots = np.flatnonzero(raw_minima == _EMPTY_BIN)
        bin_ids = empty_slots % bins
        for offsets in _densification_offsets(bins):
            if not len(empty_slots):
                break
            minima[empty_slots] = probed = raw_minima[empty_slots + offsets[bin_ids]]
            still_empty = np.flatnonzero(probed == _EMPTY_BIN)
            empty_slots = empty_slots[still_empty]
            bin_ids = bin_ids[still_empty]
        return minima.reshape(-1, bins)


@cache
def _densification_offsets(bins: int) -> np.ndarray:
    """Return a matrix whose row t holds each bin's relative offset for its t-th probe."""
    return np.argsort(
        mix64(np.arange(bins * bins)).reshape(bins, bins), axis=0
    ) - np.arange(bins)


def jaccard(
    sets: Ragged, groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of row pairs, ignoring duplicate values within a row.

    Both rows of a pair must be in the same group. Values shared by multiple rows of a group are
    indexed, and each row is encoded as a bitmap over them. Near-duplicates share most of their
    values, so comparing a pair takes only a few machine words.
    """
    row_ids, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    (left, right), sets = inverse.reshape(2, -1), sets.take(row_ids)
    groups = np.unique(groups[row_ids], return_inverse=True)[1]
    bitmaps, sizes = _build_bitmaps(sets, groups)
    intersection = np.empty(len(left), np.int64)
    for batch in slice_by_weight(bitmaps.lengths[left], _WORDS_PER_STEP):
        lhs = bitmaps.take(left[batch])
        rhs = bitmaps.take(right[batch])
        intersection[batch] = lhs.with_values(
            np.bitwise_count(lhs.values & rhs.values)
        ).sums()
    return intersection / (sizes[left] + sizes[right] - intersection)


def _build_bitmaps(sets: Ragged, groups: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return each row's bitmap over its group's shared values, and its distinct value count."""
    # Pack a (group, value) hash in the high bits and the row in the low bits for one integer sort.
    rows = sets.row_numbers()
    row_bits = len(sets).bit_length()
    packed = np.sort(
        ((sets.values ^ mix64(groups)[rows]) << row_bits).view(np.int64) | rows
    )
    packed = packed[run_offsets(packed)[:-1]]
    postings = Ragged(packed & (1 << row_bits) - 1, run_offsets(packed >> row_bits))
    sizes = np.bincount(postings.values, minlength=len(sets))

    postings = postings.take(np.flatnonzero(postings.lengths > 1))
    group = groups[postings.values[postings.offsets[:-1]]].astype(
        np.min_scalar_type(len(sets))
    )
    shared_counts = np.bincount(group, minlength=len(sets))
    bits = np.empty(len(group), np.int64)
    bits[np.argsort(group, kind="stable")] = concat_ranges(0, shared_counts)
    bits = np.repeat(bits, postings.lengths)
    widths = (shared_counts[groups] + 63) // 64
    bitmaps = Ragged.of_lengths(np.zeros(widths.sum(), np.uint64), widths)
    word_indices = bitmaps.offsets[postings.values] + (bits >> 6)
    np.add.at(bitmaps.values, word_indices, np.uint64(1) << (bits & 63).view(np.uint64))
    return bitmaps, sizes
