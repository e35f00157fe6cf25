"""A word-level suffix array over one shard of documents."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tierforge.llm.arrays import bisect, lengths_to_parent_indices, run_start_mask
from tierforge.llm.words import Words


class Matches(NamedTuple):
    """Suffix array ranges ``[low, high)`` matching the first ``length`` words of each query suffix.

    ``suffixes`` holds each suffix's starting word index. Any two ranges are equal or disjoint.
    """

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> "Matches":
        return Matches(
            self.length, self.suffixes[mask], self.low[mask], self.high[mask]
        )


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that
    are still tied, by the ranks of their two halves.
    """
    size = len(symbols)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    indices = suffixes = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(indices):
        key_order = np.argsort(keys)
        order[indices] = suffixes = suffixes[key_order]
        is_first = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, indices, 0))
        is_tied = ~(is_first & np.roll(is_first, -1))
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class SuffixArray:
    """A generalized suffix array. A unique sentinel ends each document, so no match spans two.

    ``order`` maps suffix array indices to positions in ``symbols``, and ``locate`` maps those
    positions to documents.
    """

    def __init__(self, words: Words):
        doc_indices = np.arange(len(words.counts))
        self.vocabulary = words.vocabulary
        self.symbols = np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + doc_indices
        )
        self.document_starts = words.bounds[:-1] + doc_indices
        self.order = sort_suffixes(self.symbols)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's document index and its word offset within that document."""
        doc_indices = np.searchsorted(self.document_starts, positions, "right") - 1
        return doc_indices, positions - self.document_starts[doc_indices]

    def search(self, queries: Words, max_length: int) -> Iterator[Matches]:
        """Binary-search every suffix of every query text, yielding the matches of each length.

        The search for a suffix stops after its longest match, or after ``max_length`` words.
        """
        vocabulary_map = pc.index_in(
            queries.vocabulary, value_set=self.vocabulary
        ).fill_null(-1)
        query_symbols = vocabulary_map.to_numpy()[queries.ids]
        text_ends = queries.bounds[1:][lengths_to_parent_indices(queries.counts)]
        suffixes = np.flatnonzero(query_symbols >= 0)
        matches = Matches(
            0,
            suffixes,
            np.zeros_like(suffixes),
            np.full_like(suffixes, len(self.order)),
        )
        while len(matches.suffixes) and matches.length < max_length:
            matches = self._narrow(
                matches, query_symbols[matches.suffixes + matches.length]
            )
            yield matches
            matches = matches.where(
                matches.suffixes + matches.length < text_ends[matches.suffixes]
            )

    def _narrow(self, matches: Matches, targets: np.ndarray) -> Matches:
        def get_next_symbols(indices: np.ndarray) -> np.ndarray:
            return self.symbols[self.order[indices] + matches.length]

        low = bisect(
            matches.low,
            matches.high,
            lambda active, mid: get_next_symbols(mid) < targets[active],
        )
        high = bisect(
            low,
            matches.high,
            lambda active, mid: get_next_symbols(mid) == targets[active],
        )
        return Matches(matches.length + 1, matches.suffixes, low, high).where(
            low < high
        )
