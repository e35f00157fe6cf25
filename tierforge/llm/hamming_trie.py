"""Hamming-distance self-join of 64-bit fingerprints using binary tries."""

from collections.abc import Iterator

import numpy as np

from tierforge.llm.arrays import bisect

# Maximum number of node pairs expanded per batch, to bound memory usage during traversal.
_FRONTIER = 1 << 16


class Tries:
    """Path-compressed binary tries, one for each run of sorted, distinct ``keys``.

    Each node represents a range of keys. ``first`` is the index of its first key, ``prefix`` is a
    bitmask covering the keys' common prefix, and its children are ``child`` and ``child + 1``.
    ``child`` is -1 for a leaf.
    """

    def __init__(self, keys: np.ndarray, run_starts: np.ndarray):
        low = run_starts
        high = np.append(run_starts[1:], len(keys))
        levels, n_nodes = [], 0
        while len(low):
            suffix_mask = _smear_bits_right(keys[low] ^ keys[high - 1])
            is_internal = suffix_mask != 0
            n_nodes += len(low)
            levels.append(
                (
                    low,
                    ~suffix_mask,
                    np.where(is_internal, n_nodes + 2 * np.cumsum(is_internal) - 2, -1),
                )
            )
            low, high, split_bit = (
                low[is_internal],
                high[is_internal],
                (suffix_mask ^ suffix_mask >> 1)[is_internal],
            )
            split_idx = bisect(
                low,
                high,
                lambda node_idx, key_idx, split_bit=split_bit: keys[key_idx]
                & split_bit[node_idx]
                == 0,
            )
            low = np.stack((low, split_idx), 1).ravel()
            high = np.stack((split_idx, high), 1).ravel()
        self.first, self.prefix, self.child = map(np.concatenate, zip(*levels))
        self.bits = keys[self.first]

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for keys in the same trie within ``max_distance`` bits.

        Any two keys diverge at exactly one node, so traversal starts from every sibling pair. A
        pair is pruned once the Hamming distance between its prefixes exceeds ``max_distance``;
        otherwise its shallower node is expanded.
        """
        left_children = self.child[self.child >= 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            a, b = stack.pop()
            if len(a) > _FRONTIER:
                mid = len(a) // 2
                stack += [(a[:mid], b[:mid]), (a[mid:], b[mid:])]
                continue
            prefix_a = self.prefix[a]
            prefix_b = self.prefix[b]
            distances = np.bitwise_count(
                (self.bits[a] ^ self.bits[b]) & prefix_a & prefix_b
            )
            candidate_idx = np.flatnonzero(distances <= max_distance)
            a, b = a[candidate_idx], b[candidate_idx]
            shallow_nodes = np.where(
                prefix_a[candidate_idx] <= prefix_b[candidate_idx], a, b
            )
            deep_nodes = a + b - shallow_nodes
            children = self.child[shallow_nodes]
            is_leaf = children < 0
            if is_leaf.any():
                yield self.first[a[is_leaf]], self.first[b[is_leaf]]
            if not is_leaf.all():
                deep_nodes = deep_nodes[~is_leaf]
                children = children[~is_leaf]
                stack.append(
                    (np.concatenate((children, children + 1)), np.tile(deep_nodes, 2))
                )


def find_component_roots(
    keys: np.ndarray, run_starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest key index in each key's connected component.

    Edges link keys in the same run that differ in at most ``max_distance`` bits. Pairs are merged
    incrementally with union-find, so a dense cluster's full edge list is never materialized.
    """
    roots = np.arange(len(keys))
    for a, b in Tries(keys, run_starts).near_pairs(max_distance):
        while (needs_merge := roots[a] != roots[b]).any():
            a = roots[a[needs_merge]]
            b = roots[b[needs_merge]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def _smear_bits_right(values: np.ndarray) -> np.ndarray:
    """Return a mask of each value's highest set bit and all lower bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return values
