"""Subword segmentation lattices for batches of words, with forward-backward sums over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendwatch.llm.arrays import concat_ranges, run_starts, slices_by_weight
from spendwatch.llm.vocabulary import SPACE_MARK, PieceVocabulary

# Longer words are scored in parts of this many bytes, which bounds the lattice depth.
_PART_BYTES = 4096
# Approximate number of cells per lattice, with one cell per byte and language.
_LATTICE_CELLS = 1 << 19


class PieceTrie:
    """A trie for vectorized matching of all pieces in a byte string. Every byte is a piece."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        piece_ids = {bytes([byte]): id_ for byte, id_ in enumerate(vocabulary.byte_ids)}
        for piece, id_ in vocabulary.ids.items():
            piece_ids[piece.replace(SPACE_MARK, " ").encode()] = id_
        prefixes = {
            piece[: end + 1] for piece in piece_ids for end in range(len(piece))
        }
        nodes = {
            text: n
            for n, text in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self.size = len(vocabulary)
        self._piece = np.array([piece_ids.get(text, -1) for text in nodes], np.int32)
        # One bit per (node, byte). Nodes are numbered breadth first, so the n-th set bit points to
        # the n-th node after the 256 single-byte nodes.
        branches = np.zeros(len(nodes) * 256, bool)
        branches[
            [nodes[text[:-1]] * 256 + text[-1] for text in nodes if len(text) > 1]
        ] = True
        self._branches = np.packbits(branches, bitorder="little").view("<u8")
        self._last_child = 255 + np.cumsum(
            np.bitwise_count(self._branches), dtype=np.int64
        )

    def find(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, length and id of each piece in ``data`` ending by ``limits[start]``."""
        matches = []
        start = np.arange(len(data))
        node = data.astype(np.int64)
        length = 1
        while len(start):
            piece = self._piece[node]
            terminal = np.flatnonzero(piece >= 0)
            matches.append(
                (start[terminal], np.full(len(terminal), length), piece[terminal])
            )
            branch = node * 256 + data.take(start + length, mode="clip")
            bits = self._branches[branch >> 6] >> (branch & 63).astype(np.uint64)
            active = np.flatnonzero(
                (bits & 1).astype(bool) & (start + length < limits[start])
            )
            node = (
                self._last_child[branch[active] >> 6]
                + 1
                - np.bitwise_count(bits[active])
            )
            start, length = start[active], length + 1
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """Segmentation graphs for a batch of byte strings: positions are nodes and pieces are edges."""

    def __init__(self, trie: PieceTrie, data: np.ndarray, lengths: np.ndarray) -> None:
        ends = np.cumsum(lengths)
        string_ids = np.repeat(np.arange(len(lengths)), lengths)
        start, length, self._piece = trie.find(data, ends[string_ids])
        self._string = string_ids[start]
        self._tail = start + self._string
        self._head = self._tail + length
        self._last = ends + np.arange(len(lengths))
        self._first = self._last - lengths

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each string's log-likelihood over all segmentations, per row of ``log_probs``."""
        return self._forward(log_probs)[:, self._last]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, given the string frequencies in ``weights``."""
        (forward,) = self._forward(log_probs[None])
        depth = self._last[self._string] - self._tail
        (backward,) = self._sum_paths(log_probs[None], self._head, self._tail, depth)
        edge_scores = (
            forward[self._tail] + log_probs[self._piece] + backward[self._head]
        )
        posteriors = np.exp(edge_scores - forward[self._last][self._string])
        return np.bincount(
            self._piece, posteriors * weights[self._string], len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        depth = self._head - self._first[self._string]
        return self._sum_paths(log_probs, self._tail, self._head, depth)

    def _sum_paths(
        self,
        log_probs: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of all paths into each node, a byte per step for all strings."""
        sums = np.zeros((len(log_probs), self._last[-1] + 1))
        order = np.argsort(depth * sums.shape[1] + target)
        for edges in np.split(order, run_starts(depth[order])[1:]):
            path_scores = sums.take(source[edges], 1) + log_probs.take(
                self._piece[edges], 1
            )
            starts = run_starts(target_nodes := target[edges])
            sums[:, target_nodes[starts]] = np.logaddexp.reduceat(
                path_scores, starts, axis=1
            )
        return sums


class WordLattices:
    """Lattices for the lower-cased words in a batch of texts, each word with a leading space.

    Pieces never cross word boundaries, so a text's sum over segmentations is the product of its
    words' sums, and each distinct word needs only one lattice.
    """

    def __init__(self, trie: PieceTrie, texts: pa.Array) -> None:
        word_lists = pc.utf8_split_whitespace(texts)
        encoded = pc.dictionary_encode(word_lists.flatten())
        lowered = pc.utf8_lower(encoded.dictionary).cast(pa.string())
        words = pc.if_else(
            pc.equal(lowered, ""), "", pc.binary_join_element_wise("", lowered, " ")
        )
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        part_counts = -(-lengths // _PART_BYTES)
        self._trie = trie
        self._n_texts = len(texts)
        self._n_words = len(words)
        self._text = pc.list_parent_indices(word_lists).to_numpy()
        self._word = encoded.indices.to_numpy()
        self._data = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
        self._part_word = np.repeat(np.arange(len(words)), part_counts)
        remaining = (
            lengths[self._part_word] - concat_ranges(0, part_counts) * _PART_BYTES
        )
        self._part_bytes = np.minimum(remaining, _PART_BYTES)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each text, with one row per language in ``log_probs``."""
        word_scores = np.zeros((self._n_words, len(log_probs)))
        for word_ids, lattice in self._lattices(len(log_probs)):
            np.add.at(word_scores, word_ids, lattice.log_likelihoods(log_probs).T)
        return np.stack(
            [
                np.bincount(self._text, scores[self._word], self._n_texts)
                for scores in word_scores.T
            ]
        )

    def expected_counts(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each piece's expected count in the texts, under one language's probabilities."""
        word_counts = np.bincount(self._word, minlength=self._n_words)
        counts = np.zeros(len(log_probs))
        for word_ids, lattice in self._lattices(1):
            counts += lattice.expected_counts(log_probs, word_counts[word_ids])
        return counts

    def _lattices(self, languages: int) -> Iterator[tuple[np.ndarray, Lattice]]:
        offsets = np.concatenate([[0], np.cumsum(self._part_bytes)])
        for batch in slices_by_weight(
            self._part_bytes, _LATTICE_CELLS // max(languages, 4)
        ):
            data = self._data[offsets[batch.start] : offsets[batch.stop]]
            yield self._part_word[batch], Lattice(
                self._trie, data, self._part_bytes[batch]
            )
