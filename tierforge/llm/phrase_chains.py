"""Extend fixed-length phrase matches to maximal matches without scanning their full length.

Identical ``w``-word phrases share an id, so a match of ``w + k`` words is a chain of ``k + 1``
matching ids at consecutive positions. Only the positions of matched phrases are considered. Chains
are compared by prefix doubling, which is exact and requires no hashing.
"""

from typing import NamedTuple

import numpy as np

from tierforge.llm.arrays import bisect


class PhrasePositions(NamedTuple):
    """Ascending positions and their phrase ids. Texts are separated by at least one position."""

    places: np.ndarray
    phrases: np.ndarray


def find_longest_chains(
    queries: PhrasePositions, targets: PhrasePositions
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's longest matching chain length and the first target with that match.

    ``queries`` must be non-empty, and every query phrase must occur in ``targets``.
    """
    positions = np.concatenate(
        (queries.places, targets.places + queries.places[-1] + 2)
    )
    offsets = np.arange(len(positions)) + np.cumsum(
        np.diff(positions, prepend=positions[0]) > 1
    )
    # Each gap holds a unique negative sentinel so that chains cannot extend across it.
    symbols = -1 - np.arange(offsets[-1] + 2)
    symbols[offsets] = np.concatenate((queries.phrases, targets.phrases))
    index = _PrefixDoublingIndex(symbols)
    query_offsets, target_offsets = np.split(offsets, [len(queries.places)])
    target_order = np.argsort(index.rank[target_offsets])
    target_offsets = target_offsets[target_order]

    # In suffix order, the best target is adjacent to the query and ties form a contiguous range.
    insertion_points = np.searchsorted(
        index.rank[target_offsets], index.rank[query_offsets]
    )
    before, after = (
        target_offsets.take(insertion_points + step, mode="clip") for step in (-1, 0)
    )
    max_lengths = np.maximum(
        index.shared(query_offsets, before), index.shared(query_offsets, after)
    )

    def is_longest_match(query_idx: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
        return (
            index.shared(query_offsets[query_idx], target_offsets[target_idx])
            == max_lengths[query_idx]
        )

    low, high = (
        symbols[target_offsets].searchsorted(queries.phrases, side)
        for side in ("left", "right")
    )
    low = bisect(
        low,
        insertion_points,
        lambda query_idx, target_idx: ~is_longest_match(query_idx, target_idx),
    )
    return max_lengths, _range_minima(
        target_order, low, bisect(insertion_points, high, is_longest_match)
    )


class _PrefixDoublingIndex:
    """Ranks of all substrings of length 1, 2, 4, ... (Karp, Miller and Rosenberg, 1972).

    ``rank`` holds each suffix's position in sorted order. The last symbol must be unique.
    """

    def __init__(self, symbols: np.ndarray):
        self._names_by_width = {}
        distinct, ranks = np.unique(symbols, return_inverse=True)
        while len(distinct) < len(ranks):
            width = 1 << len(self._names_by_width)
            self._names_by_width[width] = ranks.astype(np.int32)
            rank_pairs = ranks * len(ranks) + np.roll(ranks, -width)
            distinct, ranks = np.unique(rank_pairs, return_inverse=True)
        self.rank = ranks

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct suffixes."""
        length = np.zeros(len(a), np.int64)
        for width, ranks in reversed(self._names_by_width.items()):
            length += width * (ranks[a + length] == ranks[b + length])
        return length


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values[low:high]`` for each range, using the sparse table method."""
    minima, width = values[low], 1
    while len(active := np.flatnonzero(high - low >= 2 * width)):
        values = np.minimum(values[:-width], values[width:])
        width *= 2
        minima[active] = np.minimum(values[low[active]], values[high[active] - width])
    return minima
