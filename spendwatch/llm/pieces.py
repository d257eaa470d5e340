"""SentencePiece encoding and decoding of whole documents."""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendwatch.llm.frames import share, sanitized_text, with_row_results
from spendwatch.llm.viterbi import PieceGraph, StreamingViterbi
from spendwatch.llm.vocabulary import SPACE_MARK, PieceVocabulary

# These limits cap each worker's caches at about 200 MB in total.
_REMEMBERED_WORDS = 800_000
_REMEMBERED_PARTS = 100_000
_MAX_CACHED_LENGTH = 32
_REMEMBERED_STEPS = 1_000_000

_WORD_START = re.compile(f"{SPACE_MARK}(?<!{SPACE_MARK}{SPACE_MARK})")
_UNKNOWN_TEXT = "\N{REPLACEMENT CHARACTER}".encode()


class _EncodingCache(dict):
    """Cache of packed ids by text. Evicts the newer half when full, as common texts come early."""

    def __init__(self, encode: Callable[[str], bytes], capacity: int) -> None:
        self._encode, self._capacity = encode, capacity

    def __missing__(self, text: str) -> bytes:
        if len(self) >= self._capacity:
            for key in list(islice(self, len(self) // 2, None)):
                del self[key]
        packed = self._encode(text)
        if len(text) <= _MAX_CACHED_LENGTH:
            self[text] = packed
        return packed


@dataclass
class PieceCodec:
    """Converts between text and token ids. Lookup tables are built lazily, where first used."""

    vocabulary: PieceVocabulary

    def encode(self, text: str) -> np.ndarray:
        if self._graph.size > _REMEMBERED_STEPS:
            del self._graph
        normalized = self.vocabulary.processor.normalize(text)
        head, *words = (
            _WORD_START.split(normalized) if self._words_stay_apart else [normalized]
        )
        packed = b"".join([self._search(head), *map(self._words.__getitem__, words)])
        return np.frombuffer(packed, np.intc)

    def decode(self, ids: Sequence[int | None]) -> str:
        raw_ids = np.asarray(ids, float)
        unknown_idx = len(self._spellings) - 1
        indices = np.where(
            (raw_ids >= 0) & (raw_ids < unknown_idx), raw_ids, unknown_idx
        ).astype(np.int32)
        token_bytes = pa.ListArray.from_arrays(
            [0, len(indices)], self._spellings.take(indices)
        )
        text = pc.binary_join(token_bytes, b"")[0].as_py().decode(errors="replace")
        return text.removeprefix(self._added_prefix)

    def _encode_word(self, word: str) -> bytes:
        """Encode a word in parts. Paths converge at gaps no piece spans, such as before a comma."""
        bigrams = self._joined
        splits = [
            idx for idx, pair in enumerate(pairwise(word), 1) if pair not in bigrams
        ]
        if not splits:
            return self._search(SPACE_MARK + word)
        rest = [
            self._parts[word[start:end]]
            for start, end in pairwise([*splits, len(word)])
        ]
        return b"".join([self._words[word[: splits[0]]], *rest])

    def _search(self, text: str) -> bytes:
        pieces = StreamingViterbi(self._graph).feed(text, final=True)
        packed = self._packed_ids
        return b"".join(
            [packed.get(piece) or self._fall_back(piece) for piece in pieces]
        )

    def _fall_back(self, character: str) -> bytes:
        ids = [self.vocabulary.byte_ids[byte] for byte in character.encode()]
        return array(
            "i", ids if self.vocabulary.has_byte_fallback else ids[:1]
        ).tobytes()

    @cached_property
    def _words_stay_apart(self) -> bool:
        """Whether no piece spans two words, so all Viterbi paths converge at word boundaries."""
        return not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.vocabulary.ids
        )

    @cached_property
    def _words(self) -> _EncodingCache:
        return _EncodingCache(self._encode_word, _REMEMBERED_WORDS)

    @cached_property
    def _parts(self) -> _EncodingCache:
        return _EncodingCache(self._search, _REMEMBERED_PARTS)

    @cached_property
    def _joined(self) -> set[tuple[str, str]]:
        """The character bigrams that occur in at least one piece."""
        return {pair for piece in self.vocabulary.ids for pair in pairwise(piece)}

    @cached_property
    def _graph(self) -> PieceGraph:
        # Free the tables of any previous graph or codec, which reference cycles keep alive.
        gc.collect()
        return PieceGraph(self.vocabulary)

    @cached_property
    def _packed_ids(self) -> dict[str, bytes]:
        return {
            piece: array("i", [id_]).tobytes()
            for piece, id_ in self.vocabulary.ids.items()
        }

    @cached_property
    def _spellings(self) -> pa.Array:
        """The decoded bytes of each token id, plus a final entry for out-of-range ids."""
        vocabulary = self.vocabulary
        control_ids = filter(vocabulary.processor.is_control, range(len(vocabulary)))
        bytes_by_id = dict.fromkeys(control_ids, b"")
        if vocabulary.has_byte_fallback:
            bytes_by_id |= {
                id_: bytes([byte]) for byte, id_ in enumerate(vocabulary.byte_ids)
            }
        for piece, id_ in vocabulary.ids.items():
            bytes_by_id[id_] = piece.replace(SPACE_MARK, " ").encode()
        return pa.array(
            [bytes_by_id.get(id_, _UNKNOWN_TEXT) for id_ in range(len(vocabulary) + 1)]
        )

    @cached_property
    def _added_prefix(self) -> str:
        """The dummy prefix (a space) that most models prepend to every text."""
        return (
            " "
            if self.vocabulary.processor.normalize("a").startswith(SPACE_MARK)
            else ""
        )


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, *, verify: bool = False
) -> DataFrame:
    """Tokenize each full text with a unigram or BPE model, adding ``token_ids`` and ``n_tokens``.

    Out-of-vocabulary characters use byte fallback if the model supports it, and the unknown piece
    otherwise. Special token names are treated as ordinary text, and no special tokens are added.
    With ``verify``, a ``lossless`` column reports whether the ids decode back to the text. It is
    false when the model's normalization changes the text: for example, every model reads U+2581 as
    a space.

    Null and empty texts have no tokens. Ties between paths are broken by the longer last piece.
    Only the text is read, so document ids may be null or duplicated, and there is no shuffle.
    """
    codec = _broadcast_codec(docs, model_path)

    def encode(text: str) -> tuple:
        ids = codec.value.encode(text)
        return (
            (ids, len(ids), codec.value.decode(ids) == text)
            if verify
            else (ids, len(ids))
        )

    schema = "token_ids array<int>, n_tokens long" + (
        ", lossless boolean" if verify else ""
    )
    return with_row_results(docs, encode, schema, sanitized_text())


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    Null and empty lists decode to an empty string. Control ids are skipped. Null ids, unknown ids
    and invalid UTF-8 bytes decode to U+FFFD.
    """
    codec = _broadcast_codec(df, model_path)
    return with_row_results(
        df,
        lambda ids: (codec.value.decode(ids or ()),),
        "text string",
        col("token_ids"),
    )


def _broadcast_codec(df: DataFrame, model_path: str | None) -> Broadcast[PieceCodec]:
    return share(df, PieceCodec(PieceVocabulary.load(model_path)))
