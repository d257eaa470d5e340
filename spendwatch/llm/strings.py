"""String utilities that preserve character offsets."""

from __future__ import annotations

from collections.abc import Iterable


def fold_case(text: str) -> str:
    """Lowercase a text while preserving character offsets."""
    # The dotted capital I is the only character that gets longer when lowercased.
    return text.replace("İ", "I").lower()


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
