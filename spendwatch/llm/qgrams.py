"""Approximate search for many short strings: a q-gram filter, then banded alignment.

An edit changes at most ``q`` of a string's q-grams. So a string of length ``m`` that occurs within
``k`` edits shares at least ``m + 1 - q * (k + 1)`` of them with the text, on diagonals at most
``k`` apart (Jokinen and Ukkonen, 1991; Rasmussen, Stoye and Myers, 2006). A window slides along
each diagonal band of a whole item, and is aligned wherever its hit count reaches that threshold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spendwatch.llm.arrays import (
    concat_ranges,
    run_starts,
    slices_by_weight,
    window_hashes,
)
from spendwatch.llm.strings import fold_case

# Outside the Unicode range, so no alignment can cross a run of it longer than the edit budget.
_SEPARATOR_CODE_POINT = 0x110000
_SPACE = ord(" ")

# Batch sizes that bound memory use: characters scanned, q-gram hits counted and bands aligned.
_CHARS_AT_ONCE = 1 << 18
_HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 1 << 11


@dataclass(frozen=True)
class MatchRule:
    """Defines a leak as a match of any item window within ``error_rate`` edits per character.

    An item's windows are all its substrings of length ``excerpt`` or ``window``. The former detect
    short quotes, and the latter tolerate more edits close together. ``excerpt`` is clamped between
    ``min_chars`` and ``window``. Items shorter than a window are matched in full. Items shorter
    than ``min_chars`` are ignored because they could match by chance.
    """

    window: int = 100
    error_rate: float = 0.08
    q: int = 8
    min_chars: int = 24
    excerpt: int = 55

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.window or self.error_rate < 0:
            raise ValueError(
                "need 1 <= q <= min_chars <= window, and an error rate of 0 or more"
            )
        if self.min_hits(np.arange(self.min_chars, self.window + 1)).min() < 1:
            raise ValueError(
                "at this error rate a match might share no q-gram: choose a smaller q"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.floor(self.error_rate * np.asarray(length) + 1e-9).astype(np.int64)

    def min_hits(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.budget(length) + 1)

    @property
    def sizes(self) -> list[int]:
        return sorted(
            {min(max(self.excerpt, self.min_chars), self.window), self.window}
        )

    def windows(self, length: int) -> list[slice]:
        if length < self.min_chars:
            return []
        sizes = sorted({min(size, length) for size in self.sizes})
        return [
            slice(start, start + size)
            for size in sizes
            for start in range(length - size + 1)
        ]


def normalize(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with whitespace runs collapsed, and their original offsets."""
    codes = np.maximum(
        np.frombuffer(fold_case(text).encode("utf-32-le"), np.uint32), _SPACE
    )
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    offsets = np.flatnonzero(keep_mask)
    return codes[offsets], offsets


class WindowIndex:
    """An inverted index of q-gram positions over concatenated benchmark items."""

    def __init__(self, items: list[tuple[int | None, str]], rule: MatchRule) -> None:
        normalized = ((item_id, normalize(text.strip())[0]) for item_id, text in items)
        eligible = [
            (item_id, codes)
            for item_id, codes in normalized
            if len(codes) >= rule.min_chars
        ]
        self._rule = rule
        self._slack = int(rule.budget(rule.window))
        self._items = [item_id for item_id, _ in eligible]
        lengths = np.array([len(codes) for _, codes in eligible], np.int64)
        self._ends = np.cumsum(lengths)
        self._begins = self._ends - lengths
        required_hits = rule.min_hits(np.minimum.outer(lengths, rule.sizes))
        self._fewest_hits = int(required_hits.min(initial=rule.window))
        padding = np.zeros(rule.window, np.uint32)
        self._codes = np.concatenate([*(codes for _, codes in eligible), padding])
        # Q-grams are indexed by hash. Collisions only add hits, so they cause no false negatives.
        positions = concat_ranges(self._begins, lengths - rule.q + 1)
        self._slot_bits = min(len(positions).bit_length() + 4, 23)
        slots = self._slots(self._codes)[positions]
        self._places = positions[np.argsort(slots)].astype(np.int32)
        self._firsts = np.zeros((1 << self._slot_bits) + 1, np.int32)
        self._firsts[1:] = np.cumsum(np.bincount(slots, minlength=1 << self._slot_bits))

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """For each text, return ``(item_id, start, end, edits)`` for the spans matching an item."""
        sizes = np.array([len(text) + 1 for text in texts], np.int64)
        batches = slices_by_weight(sizes, _CHARS_AT_ONCE // 2)
        return [
            leaks for batch in batches for leaks in self._search_together(texts[batch])
        ]

    def _search_together(self, texts: list[str]) -> list[list[tuple]]:
        normalized = [normalize(text) for text in texts]
        separator = np.full(self._slack + 1, _SEPARATOR_CODE_POINT, np.uint32)
        stream = np.concatenate(
            [part for codes, _ in normalized for part in (codes, separator)]
        )
        text_starts = np.cumsum(
            [0, *(len(codes) + len(separator) for codes, _ in normalized)]
        )
        matches_by_text = [defaultdict(set) for _ in texts]
        for items, starts, ends, edits in self._occurrences(stream, 0, len(stream)):
            text_indices = (
                np.searchsorted(text_starts, (starts + ends) // 2, "right") - 1
            )
            for text_idx in np.unique(text_indices):
                in_text = text_indices == text_idx
                offsets = normalized[text_idx][1]
                first_pos = offsets.take(
                    starts[in_text] - text_starts[text_idx], mode="clip"
                )
                last_pos = offsets.take(
                    ends[in_text] - 1 - text_starts[text_idx], mode="clip"
                )
                matches = np.stack(
                    [items[in_text], first_pos, last_pos + 1, edits[in_text]], axis=1
                )
                for item, start, end, distance in matches.tolist():
                    matches_by_text[text_idx][self._items[item]].add(
                        (start, end, distance)
                    )
        return [_merge_overlapping_matches(by_item) for by_item in matches_by_text]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = window_hashes(codes, self._rule.q)
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)

    def _occurrences(self, stream: np.ndarray, low: int, high: int) -> Iterator[tuple]:
        """Yield the items, starts, ends and edit distances of matches in ``stream[low:high]``."""
        max_match_len = self._rule.window + self._slack
        if high - low <= _CHARS_AT_ONCE + 4 * max_match_len:
            slots = self._slots(stream[low:high])
            slot_starts = self._firsts[slots]
            counts = self._firsts[1:][slots] - slot_starts
            if counts.sum() <= _HITS_AT_ONCE or high - low <= 4 * max_match_len:
                hits = self._crowded_hits(slot_starts, counts, low)
                for size in self._rule.sizes:
                    windows = self._promising_windows(*hits, size)
                    for offset in range(0, windows.shape[1], _BAND_BATCH_SIZE):
                        yield self._verify(
                            stream, *windows[:, offset : offset + _BAND_BATCH_SIZE]
                        )
                return
        # The halves overlap by the maximum match length, so every match lies fully within one.
        middle = (low + high) // 2
        yield from self._occurrences(stream, low, middle + max_match_len)
        yield from self._occurrences(stream, middle, high)

    def _crowded_hits(
        self, slot_starts: np.ndarray, counts: np.ndarray, low: int
    ) -> tuple:
        """Return the hits in bands dense enough to match a window, sorted within each band.

        Diagonals are binned by the maximum edit budget. A band is two adjacent bins, so each hit is
        in two bands. Each hit has a sort key (in which bands are more than a window apart), its
        position in the concatenated items, its diagonal, and the lowest diagonal of its band.
        """
        width = self._slack + 1
        text_pos = np.flatnonzero(counts)
        item_pos = self._places[concat_ranges(slot_starts[text_pos], counts[text_pos])]
        bins, offsets = np.divmod(
            np.repeat(text_pos + low, counts[text_pos]) - item_pos, width
        )
        hits = (bins * len(self._codes) + item_pos) * 2 * width + offsets
        hits = np.sort(
            np.concatenate([hits, hits - len(self._codes) * 2 * width + width])
        )
        sort_keys = hits // (2 * width)
        lookahead = sort_keys[self._fewest_hits - 1 :]
        dense_starts = np.flatnonzero(
            lookahead - sort_keys[: len(lookahead)] <= self._rule.window - self._rule.q
        )
        dense_idx = _covered_positions(dense_starts, dense_starts + self._fewest_hits)[
            1
        ]
        sort_keys, offsets = np.divmod(hits[dense_idx], 2 * width)
        bands, item_pos = np.divmod(sort_keys, len(self._codes))
        return sort_keys, item_pos, bands * width + offsets, bands * width

    def _promising_windows(
        self,
        sort_keys: np.ndarray,
        item_pos: np.ndarray,
        diagonals: np.ndarray,
        band_starts: np.ndarray,
        size: int,
    ) -> np.ndarray:
        """Return candidate windows of ``size``, once for each band in which they have enough hits.

        The rows are the item, position, length, diagonal of a hit, and lowest diagonal of the band.
        """
        items = np.searchsorted(self._ends, item_pos, "right")
        item_starts = self._begins[items]
        item_ends = self._ends[items]
        lengths = np.minimum(item_ends - item_starts, size)
        last_hit = np.arange(len(sort_keys)) + self._rule.min_hits(lengths) - 1
        margin = (
            lengths - self._rule.q - (sort_keys.take(last_hit, mode="clip") - sort_keys)
        )
        min_start = np.maximum(item_pos - margin, item_starts)
        max_start = np.minimum(item_pos, item_ends - lengths)
        hits = np.flatnonzero((last_hit < len(sort_keys)) & (min_start <= max_start))
        shift = (sort_keys - item_pos)[hits]
        range_idx, starts = _covered_positions(
            min_start[hits] + shift, max_start[hits] + shift + 1
        )
        hits = hits[range_idx]
        starts = starts - shift[range_idx]
        return np.stack(
            [items[hits], starts, lengths[hits], diagonals[hits], band_starts[hits]]
        )

    def _verify(
        self,
        stream: np.ndarray,
        items: np.ndarray,
        item_pos: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
        band_starts: np.ndarray,
    ) -> tuple:
        """Return the windows that match within their edit budget. Exact matches skip alignment."""
        rows = np.arange(lengths.max())[:, None]
        patterns = self._codes[item_pos + rows]
        starts = item_pos + diagonals
        mismatches = (stream.take(starts + rows, mode="wrap") != patterns) & (
            rows < lengths
        )
        results = np.stack([items, starts, starts + lengths, np.zeros_like(items)])
        if (inexact := mismatches.any(axis=0)).any():
            align_args = (
                patterns[:, inexact],
                lengths[inexact],
                (item_pos + band_starts)[inexact],
            )
            results[1:, inexact] = self._align(stream, *align_args)
        return tuple(results[:, results[3] <= self._rule.budget(lengths)])

    def _align(
        self,
        stream: np.ndarray,
        patterns: np.ndarray,
        lengths: np.ndarray,
        band_starts: np.ndarray,
    ) -> tuple:
        """Run banded semi-global alignment of the windows, one row at a time across all bands.

        Each cell stores its edit count times the band width, plus its path's starting diagonal.
        """
        budget = int(self._rule.budget(lengths.max()))
        width = self._slack + 2 * budget + 1
        band_starts = band_starts - budget
        band_text = stream.take(
            band_starts + np.arange(width + lengths.max())[:, None], mode="wrap"
        )
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        cells = np.repeat(band_offsets, len(lengths), axis=1)
        final_cells = np.empty_like(cells)
        # Any run of insertions within the budget is a sum of these powers of two.
        gaps = [1 << bit for bit in range(budget.bit_length())]
        for row in range(lengths.max()):
            deletion_costs = cells[1:] + width
            cells += (band_text[row : row + width] != patterns[row]) * np.int32(width)
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            for gap in gaps:
                np.minimum(cells[gap:], cells[:-gap] + gap * width, out=cells[gap:])
            if (is_last_row := lengths == row + 1).any():
                np.copyto(final_cells, cells, where=is_last_row)
        edits, start_offsets = np.divmod(final_cells.min(axis=0), width)
        return (
            band_starts + start_offsets,
            band_starts + final_cells.argmin(axis=0) + lengths,
            edits,
        )


def _covered_positions(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each position covered by the sorted ranges, return its first range and the position."""
    starts = np.maximum(starts, np.concatenate([starts[:1], ends[:-1]]))
    return np.repeat(np.arange(len(starts)), ends - starts), concat_ranges(
        starts, ends - starts
    )


def _merge_overlapping_matches(
    matches: dict[int | None, set[tuple[int, int, int]]],
) -> list[tuple]:
    """Merge each item's overlapping matches, keeping the minimum edit distance per merged span."""
    merged = []
    for item_id, spans in matches.items():
        max_end = -1
        for start, end, edits in sorted(spans):
            if start <= max_end:
                _, start, _, prev_edits = merged.pop()
                edits = min(edits, prev_edits)
            max_end = max(max_end, end)
            merged.append((item_id, start, max_end, edits))
    return merged
