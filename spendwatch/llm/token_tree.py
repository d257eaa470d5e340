"""A segment tree of token counts, so that an edit re-encodes only the affected leaves."""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import cached_property
from operator import add
from typing import NamedTuple

import regex
import tiktoken

# Pre-tokenization pattern for byte-level BPE. Tokens never cross pre-token boundaries.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches a character that must end a pre-token, based only on itself and the next character.
_SAFE_BOUNDARY_PATTERN = r"\P{White_Space}(?=\p{White_Space})|[\p{L}\p{N}](?=\p{P})"

# Split a leaf once edits grow it past this multiple of the target length.
_MAX_LEAF_GROWTH = 4


class Edit(NamedTuple):
    """A replacement of the characters in ``[start, end)``."""

    start: int
    end: int
    replacement: str


@dataclass
class LeafCounter:
    """Splits text into leaves at pre-token boundaries and counts the tokens in each.

    Every leaf except the last has at least ``leaf_chars`` characters.
    """

    ranks_file: bytes
    leaf_chars: int

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.ranks_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _leaf(self) -> regex.Pattern:
        return regex.compile(
            rf"(?s).{{{self.leaf_chars - 1}}}.*?(?:{_SAFE_BOUNDARY_PATTERN})|.+"
        )

    def measure(self, text: str) -> tuple[list[int], list[int]]:
        """Return the character and token counts for each leaf of a text."""
        leaves = self._leaf.findall(text)
        return list(map(len, leaves)), list(
            map(len, map(self._encoding.encode_ordinary, leaves))
        )


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a complete binary tree in which node ``n`` is the sum of ``2n`` and ``2n + 1``."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = leaves + [0] * (width - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


@dataclass
class TokenTree:
    """A segment tree of character and token counts. Node 1 is the root. Leaves may be empty."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, counter: LeafCounter) -> TokenTree:
        return cls(*map(_build_sum_tree, counter.measure(text)))

    @property
    def total(self) -> int:
        return self.tokens[1]

    def edit(
        self, text: str, edits: list[Edit], counter: LeafCounter
    ) -> tuple[str, int]:
        """Apply sorted, disjoint edits. Return the new text and the re-encoded character count."""
        parts, changes, prev_end = [], [], 0
        for nodes, start, end, region_edits in self._regions(edits):
            region = _splice_edits(text, start, end, region_edits)
            parts += [text[prev_end:start], region]
            changes.append((nodes, *counter.measure(region)))
            prev_end = end
        max_overflow = max(
            (sum(chars[len(nodes) :]) for nodes, chars, _ in changes), default=0
        )
        if max_overflow > _MAX_LEAF_GROWTH * counter.leaf_chars:
            self._regrow(changes)
        else:
            for change in changes:
                self._refill(*change)
        return "".join([*parts, text[prev_end:]]), sum(
            sum(chars) for _, chars, _ in changes
        )

    def _regions(self, edits: list[Edit]) -> list[tuple[range, int, int, list[Edit]]]:
        """Return the leaves, start, end and edits of each region that must be re-encoded.

        A region includes one character on either side of its edits. Its boundaries therefore fall
        between unchanged characters and remain pre-token boundaries after editing.
        """
        regions = []
        for edit in edits:
            first, start = self._leaf_at(edit.start - 1)
            last, last_start = self._leaf_at(edit.end)
            region_edits = []
            if regions and first < regions[-1][0].stop:
                nodes, start, _, region_edits = regions.pop()
                first = nodes.start
            region_edits.append(edit)
            regions.append(
                (
                    range(first, last + 1),
                    start,
                    last_start + self.chars[last],
                    region_edits,
                )
            )
        return regions

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing ``offset`` (clamped to the text) and its start offset."""
        offset = min(max(offset, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _refill(self, nodes: range, chars: list[int], tokens: list[int]) -> None:
        """Update leaves and their ancestors' sums in place. The last leaf absorbs any overflow."""
        for idx, node in enumerate(nodes):
            leaf_slice = slice(idx, None if node == nodes[-1] else idx + 1)
            char_delta = sum(chars[leaf_slice]) - self.chars[node]
            token_delta = sum(tokens[leaf_slice]) - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2

    def _regrow(self, changes: list[tuple[range, list[int], list[int]]]) -> None:
        """Rebuild the tree to fit more leaves, reusing the counts of unchanged leaves."""
        width = len(self.chars) // 2
        for nodes, chars, tokens in reversed(changes):
            self.chars[nodes.start : nodes.stop] = chars
            self.tokens[nodes.start : nodes.stop] = tokens
        self.chars, self.tokens = _build_sum_tree(self.chars[width:]), _build_sum_tree(
            self.tokens[width:]
        )


def _splice_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])
