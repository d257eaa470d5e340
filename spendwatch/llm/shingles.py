"""Word hashes and offsets, shingling, and MinHash LSH banding."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from spendwatch.llm.arrays import concat_ranges, run_starts, union_sets, window_hashes
from spendwatch.llm.strings import fold_case

_SHINGLE_BATCH_SIZE = 1 << 12


def word_hashes(text: str) -> np.ndarray:
    """Hash each lowercased word. Words are delimited by ASCII whitespace."""
    digests = b"".join(map(xxhash.xxh3_64_digest, fold_case(text).encode().split()))
    return np.frombuffer(digests, ">u8").astype(np.uint64)


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end offsets, in code points, and its line number."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    return starts, ends, np.flatnonzero(codes[1:] == ord("\n")).searchsorted(starts)


@dataclass(frozen=True)
class MinHashSimilarity:
    """Matches paragraphs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The MinHash bands are tuned so that a pair at the threshold collides with probability
    ``recall``, and more similar pairs with higher probability. Bands use as many rows as
    ``max_hashes`` allows, which minimizes false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    max_hashes: int = 80

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words >= 1
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and a word per shingle"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of bands and the number of hashes per band."""
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = min(self.threshold**rows, self.recall)
            bands = math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each defining a different permutation of the 64-bit integers."""
        seeds = range(math.prod(self.banding))
        return np.array(
            [[xxhash.xxh64_intdigest(b"", seed) | 1] for seed in seeds], np.uint64
        )

    def band_keys(self, *paragraphs: np.ndarray) -> np.ndarray:
        """Return one row per paragraph, with a key for each band of its MinHash signature.

        Each paragraph is an array of word hashes and must contain at least one shingle.
        """
        lengths = np.array([len(words) for words in paragraphs])
        shingle_counts = lengths - (self.shingle_words - 1)
        valid_starts = concat_ranges(lengths.cumsum() - lengths, shingle_counts)
        shingles = window_hashes(np.concatenate(paragraphs), self.shingle_words)[
            valid_starts
        ]
        shingles ^= shingles >> np.uint64(32)
        starts = shingle_counts.cumsum() - shingle_counts
        minhashes = [
            np.minimum.reduceat(shingles * factor, starts)
            for factor in self._permutations
        ]
        return np.reshape(minhashes, (*self.banding, -1)).sum(axis=1).view(np.int64).T

    def cluster(self, texts: list[str]) -> np.ndarray:
        """Return, for each text, the lowest index in its connected component of similar texts."""
        sorted_shingles = (
            np.sort(window_hashes(word_hashes(text), self.shingle_words))
            for text in texts
        )
        sets = [shingles[run_starts(shingles)] for shingles in sorted_shingles]
        sizes = np.array([len(shingles) for shingles in sets])
        text_idx = np.repeat(np.arange(len(sets)), sizes)
        _, shingle_ids, doc_freq = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # Compute all intersection sizes as one matrix product over shingles in at least two texts.
        is_shared = doc_freq[shingle_ids] > 1
        text_idx = text_idx[is_shared]
        col_idx = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
        overlap = np.zeros((len(sets), len(sets)))
        n_cols = np.count_nonzero(doc_freq > 1)
        for start in range(0, n_cols, _SHINGLE_BATCH_SIZE):
            in_batch = (col_idx >= start) & (col_idx < start + _SHINGLE_BATCH_SIZE)
            incidence = np.zeros(
                (len(sets), min(n_cols - start, _SHINGLE_BATCH_SIZE)), np.float32
            )
            incidence[text_idx[in_batch], col_idx[in_batch] - start] = 1
            overlap += incidence @ incidence.T
        roots = np.arange(len(sets))
        union_sets(
            roots,
            *np.nonzero(overlap / (sizes + sizes[:, None] - overlap) >= self.threshold),
        )
        return roots
