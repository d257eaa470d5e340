"""Shared NumPy helpers that operators use inside executor tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Fibonacci hashing multiplier (2**64 divided by the golden ratio): odd, with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Below this length, NumPy call overhead outweighs the cost of the arithmetic.
_SHORT_ARRAY_LENGTH = 2048


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each of weight at most ``limit`` excluding its last element."""
    starts = run_starts((np.cumsum(weights) - weights) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values. High bits are best mixed."""
    if width <= len(values) < _SHORT_ARRAY_LENGTH:
        return np.convolve(values, np.full(width, _HASH_MULTIPLIER).cumprod(), "valid")
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find). ``roots[i]`` is the minimum of ``i``'s set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def star_edges(nodes: np.ndarray, roots: np.ndarray) -> list[np.ndarray]:
    """Return a minimal edge list connecting each set: one edge from each non-root to its root."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return [nodes[non_roots], nodes[roots[non_roots]]]
