"""Find fuzzy passage matches between two documents by chaining and aligning exact matches."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Prevents floating-point error from rejecting a passage exactly at the minimum identity.
TOLERANCE = 1e-9


class Match(NamedTuple):
    """An exact match of ``length`` words at ``start`` (document) and ``source_start`` (source)."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length

    def gap_to(self, next_match: Match) -> int:
        """Return the size of the gap between this match and ``next_match``, in edits."""
        return max(
            next_match.start - self.end, next_match.source_start - self.source_end
        )


class PrefixMaxTree:
    """A Fenwick tree with O(log n) point updates and prefix-maximum queries."""

    def __init__(self, size: int, min_value):
        self._floor = min_value
        self._nodes = [min_value] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        """Set entry ``index`` to the maximum of its current value and ``value``."""
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def greatest(self, count: int):
        """Return the maximum of the first ``count`` entries."""
        max_value = self._floor
        while count:
            max_value = max(max_value, self._nodes[count])
            count &= count - 1
        return max_value


def chain_scores(matches: Sequence[Match], gap_cost: float) -> list[tuple[float, int]]:
    """Return the score and predecessor index (or -1) of the best chain ending at each match.

    ``matches`` must be in document order. Matches within a chain are also in source order. A chain
    scores one point per matched word, minus ``gap_cost`` per word skipped on either side. The gap
    penalty separates into one term for each of the two matches, so the best predecessor can be
    found with a prefix-maximum query over source positions.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = PrefixMaxTree(len(source_ends), (float("-inf"), -1))
    scores = []
    for index, match in enumerate(matches):
        adjusted_score, predecessor = tree.greatest(
            bisect_right(source_ends, match.source_start)
        )
        prefix_score = adjusted_score - gap_cost * (match.start + match.source_start)
        score = match.length + max(prefix_score, 0)
        scores.append((score, predecessor if prefix_score > 0 else -1))
        adjusted_score = score + gap_cost * (match.end + match.source_end)
        tree.raise_to(
            bisect_left(source_ends, match.source_end), (adjusted_score, index)
        )
    return scores


def chains(
    matches: Sequence[Match], gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Group all matches into collinear chains, best first, splitting at gaps over ``max_gap``."""
    scores = chain_scores(matches, gap_cost)
    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain: list[Match] = []
        while index not in visited and not (
            chain and matches[index].gap_to(chain[-1]) > max_gap
        ):
            visited.add(index)
            chain.append(matches[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def align(words: list[int], source: list[int], chain: Sequence[Match]) -> list[Match]:
    """Extend a chain with the words that match before, between and after its exact matches."""
    head = chain[0]
    reverse_pairs = longest_common_subsequence(
        words[: head.start][::-1], source[: head.source_start][::-1]
    )
    alignment = [
        Match(head.start - 1 - i, head.source_start - 1 - j, 1)
        for i, j in reverse_pairs
    ][::-1]
    for match, next_match in pairwise([*chain, Match(len(words), len(source), 0)]):
        gap = (
            words[match.end : next_match.start],
            source[match.source_end : next_match.source_start],
        )
        alignment.append(match)
        alignment += (
            Match(match.end + i, match.source_end + j, 1)
            for i, j in longest_common_subsequence(*gap)
        )
    return alignment


def longest_common_subsequence(
    left: list[int], right: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of an LCS using a bit-parallel algorithm (Allison and Dix, 1986)."""
    position_masks: dict[int, int] = {}
    for bit, word in enumerate(reversed(right)):
        position_masks[word] = position_masks.get(word, 0) | 1 << bit
    bit_rows, row = [], 0
    for word in reversed(left):
        combined_mask = row | position_masks.get(word, 0)
        row = combined_mask & ~(combined_mask - (row << 1 | 1))
        bit_rows.append(row)
    i = j = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            yield i, j
            i, j = i + 1, j + 1
        elif bit_rows[-1 - i] >> (len(right) - 1 - j) & 1:
            i += 1
        else:
            j += 1


def find_best_segments(
    alignment: Sequence[Match], min_identity: float, max_edits: int
) -> Iterator[tuple[Match, Match, float]]:
    """Yield the first match, last match and identity of each best-scoring alignment segment.

    The edit penalty is set so that a positive score requires at least ``min_identity``. A segment
    ends at its peak once the score drops by more than the cost of ``max_edits`` edits (X-drop).
    """
    edit_cost = min_identity / (1 - min_identity)
    first = 0
    while first < len(alignment):
        matched, edits = alignment[first].length, 0
        best_score, last, identity = matched, first, 1.0
        for index in range(first + 1, len(alignment)):
            edits += alignment[index - 1].gap_to(alignment[index])
            if matched - edit_cost * edits < max(best_score - edit_cost * max_edits, 0):
                break
            matched += alignment[index].length
            if matched - edit_cost * edits > best_score:
                best_score = matched - edit_cost * edits
                last = index
                identity = matched / (matched + edits)
        yield alignment[first], alignment[last], identity
        first = last + 1


def extend(
    words: Sequence[int], source: Sequence[int], edit_cost: float, max_edits: int
) -> tuple[int, int, float]:
    """Return the document length, source length and identity of the longest prefix alignment.

    Uses the same scoring as :func:`find_best_segments`, but searches all alignments in order of
    increasing edit count.
    """
    longest, best_scores, edits = (0, 0, 1.0), {}, 0
    # Maps each position pair to the matched word count and peak score along its path.
    frontier = {(0, 0): (0, 0.0)}
    while frontier:
        next_frontier, cost = {}, edit_cost * edits
        for (i, j), (matched, peak_score) in frontier.items():
            start = i
            while i < len(words) and j < len(source) and words[i] == source[j]:
                i, j = i + 1, j + 1
            matched += i - start
            score = matched - cost
            if i > start:
                if score <= best_scores.get((i, j), -1):
                    continue
                best_scores[i, j] = score
                if score >= peak_score - TOLERANCE:
                    peak_score = score
                    if i > longest[0]:
                        longest = i, j, matched / (matched + edits)
            score -= edit_cost
            if score + TOLERANCE >= max(peak_score - edit_cost * max_edits, 0):
                if i < len(words) and j < len(source):
                    for position in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
                        if score > best_scores.get(position, -1):
                            best_scores[position], next_frontier[position] = score, (
                                matched,
                                peak_score,
                            )
        frontier, edits = next_frontier, edits + 1
    return longest
