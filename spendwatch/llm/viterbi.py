"""A streaming Viterbi search for the segmentation defined by a SentencePiece model.

For a unigram model, this is the highest-probability path. A BPE model has no probabilities, but
its output is the only path in which every pair of adjacent pieces is unchanged by re-encoding
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The same search finds that path
by allowing only transitions between such pairs.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

from spendwatch.llm.vocabulary import PieceVocabulary

# In a unigram model, an unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class LazyTable(dict):
    """A dictionary that computes and caches each value on first access."""

    __slots__ = ["_compute"]

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: str):
        value = self[key] = self._compute(key)
        return value


class Window(LazyTable):
    """An automaton state for the longest input suffix that could match a piece.

    Indexing by a character returns the next state. ``endings`` holds the length, text, score and
    allowed predecessors of each piece that ends here, longest first. ``open_lengths`` holds the
    lengths of the partial matches that further input could complete.
    """

    __slots__ = ["endings", "open_lengths"]


class PieceGraph:
    """An automaton of the pieces ending at each character, their scores and allowed transitions.

    The graph is built lazily as text is read. ``size`` is the number of transitions cached so far.
    """

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        get_score = vocabulary.processor.get_score
        self._scores = {piece: get_score(id_) for piece, id_ in vocabulary.ids.items()}
        self._stems = {
            piece[:end] for piece in self._scores for end in range(1, len(piece))
        }
        self._unknown = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._windows, self._endings = LazyTable(self._window), LazyTable(self._ending)
        self.is_unigram = vocabulary.is_unigram
        self.longest = max(map(len, self._scores))
        self.size = 0
        self.start = self._windows[""]

    def _window(self, text: str) -> Window:
        suffixes = [text[start:] for start in range(len(text))]
        window = Window(partial(self._advance, text))
        pieces = (
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        )
        window.endings = [self._endings[piece] for piece in pieces]
        window.open_lengths = [
            len(suffix) for suffix in reversed(suffixes) if suffix in self._stems
        ]
        return window

    def _advance(self, text: str, character: str) -> Window:
        self.size += 1
        text += character
        while len(text) > 1 and text not in self._stems and text not in self._scores:
            text = text[1:]
        return self._windows[text]

    def _ending(self, piece: str) -> tuple[int, str, float, LazyTable]:
        score = self._scores.get(piece, self._unknown) if self.is_unigram else 0.0
        return len(piece), piece, score, LazyTable(partial(self._may_follow, piece))

    def _may_follow(self, piece: str, previous: str) -> bool:
        """Return whether ``piece`` may follow ``previous``, which may be empty.

        For BPE, merging their characters must reproduce the same pieces.
        """
        self.size += 1
        if self.is_unigram:
            return True
        symbols = [*previous, *piece]
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([previous, piece] if previous else [piece])


class StreamingViterbi:
    """Segments normalised text incrementally, buffering only the uncommitted suffix.

    For each boundary since the last commit, it stores the best path's score and last piece. The
    piece also serves as the backpointer.
    """

    __slots__ = ["_graph", "_pieces", "_scores", "_window"]

    def __init__(self, graph: PieceGraph) -> None:
        self._graph = graph
        self._window = graph.start
        self._scores = [0.0]
        self._pieces = [""]

    @property
    def undecided(self) -> int:
        """The number of characters read but not yet committed."""
        return len(self._pieces) - 1

    def feed(self, text: str, final: bool = False) -> list[str]:
        """Consume more text and return the pieces that further input cannot change.

        If ``final`` is true, treat this as the end of the input and commit the entire best path.
        """
        committed, stride = [], self._graph.longest
        for end in range(stride, len(text), stride):
            self._read(text[end - stride : end])
            committed += self._commit(self._convergence())
        self._read(text[(len(text) - 1) // stride * stride :])
        return committed + self._commit(
            self.undecided if final else self._convergence()
        )

    def _read(self, text: str) -> None:
        window = self._window
        scores = self._scores
        pieces = self._pieces
        neg_inf = -math.inf
        for character in text:
            window = window[character]
            best_score, best_piece = neg_inf, character
            for length, piece, score, may_follow in window.endings:
                if (total := scores[-length] + score) > best_score and may_follow[
                    pieces[-length]
                ]:
                    best_score, best_piece = total, piece
                    if best_score == 0.0:  # A log-probability cannot exceed zero.
                        break
            scores.append(best_score)
            pieces.append(best_piece)
        self._window = window

    def _convergence(self) -> int:
        """Return the last boundary shared by all surviving paths."""
        distances = [0, *self._window.open_lengths]
        max_distance = distances[-1]
        while distances[0] < max_distance:
            predecessor_distance = distances[0] + len(self._pieces[-1 - distances[0]])
            heapq.heapreplace(distances, predecessor_distance)
            max_distance = max(max_distance, predecessor_distance)
        return self.undecided - max_distance

    def _commit(self, boundary: int) -> list[str]:
        pieces = self._pieces
        path = []
        position = boundary
        while position:
            path.append(piece := pieces[position])
            position -= len(piece)
        del pieces[:boundary], self._scores[:boundary]
        return path[::-1]
