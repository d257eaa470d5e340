"""A hierarchical index of bit strings for Hamming-distance search.

Neighbours in Gray-code order differ in few bits. Each internal node stores the bits common to all
its leaves, so when two nodes already differ in too many bits, all pairs of their leaves are pruned
(Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries over
MapReduce", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spendwatch.llm.arrays import concat_ranges

_PAIR_BATCH_SIZE = 1 << 15


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Return the position of each 64-bit string in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


class _TreeLevel(NamedTuple):
    """One tree level. All leaves under node ``n`` match ``pattern[n]`` on the ``mask[n]`` bits."""

    pattern: np.ndarray
    mask: np.ndarray
    first_child: np.ndarray
    last_child: np.ndarray


class GrayIndex:
    """A binary tree over each group of fingerprints. All trees are built and searched together."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray) -> None:
        self._order = np.lexsort((gray_rank(fingerprints), groups))
        leaves = fingerprints[self._order]
        leaf_ids = np.arange(len(fingerprints))
        self._levels = [_TreeLevel(leaves, ~np.zeros_like(leaves), leaf_ids, leaf_ids)]
        widths = np.unique(groups, return_counts=True)[1]
        while (widths > 1).any():
            pattern, mask, _, _ = self._levels[-1]
            first = np.flatnonzero(concat_ranges(0, widths) % 2 == 0)
            last = np.append(first[1:], len(pattern)) - 1
            common_mask = mask[first] & mask[last] & ~(pattern[first] ^ pattern[last])
            self._levels.append(
                _TreeLevel(pattern[first] & common_mask, common_mask, first, last)
            )
            widths = (widths + 1) // 2

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of indices of all same-group pairs at most ``max_distance`` bits apart."""
        roots = np.arange(len(self._levels[-1].mask))
        stack = [
            (len(self._levels) - 1, np.stack([roots, roots, np.zeros_like(roots)]))
        ]
        while stack:
            height, pairs = stack.pop()
            if height == 0:
                left, right, _ = pairs[:, pairs[0] != pairs[1]]
                yield self._order[left], self._order[right]
                continue
            child_pairs = self._descend(height, pairs)
            child_pairs = child_pairs[:, child_pairs[2] <= max_distance]
            for start in range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE):
                stack.append(
                    (height - 1, child_pairs[:, start : start + _PAIR_BATCH_SIZE])
                )

    def _descend(self, height: int, pairs: np.ndarray) -> np.ndarray:
        """Expand node pairs (rows of left nodes, right nodes and distances) into child pairs."""
        level = self._levels[height]
        child_level = self._levels[height - 1]
        left, right, distances = pairs
        lefts = level.first_child[left] + np.array([[0], [0], [1], [1]])
        rights = level.first_child[right] + np.array([[0], [1], [0], [1]])
        in_bounds = (lefts <= level.last_child[left]) & (
            rights <= level.last_child[right]
        )
        is_valid = in_bounds & (lefts <= rights)
        parent = np.nonzero(is_valid)[1]
        lefts = lefts[is_valid]
        rights = rights[is_valid]
        compared_mask = (level.mask[left] & level.mask[right])[parent]
        new_mask = child_level.mask[lefts] & child_level.mask[rights] & ~compared_mask
        delta = np.bitwise_count(
            (child_level.pattern[lefts] ^ child_level.pattern[rights]) & new_mask
        )
        return np.stack([lefts, rights, distances[parent] + delta])
