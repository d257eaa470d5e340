"""Loaders for public tokenizer files, which are read on the driver and broadcast to executors."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from sentencepiece import SentencePieceProcessor

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"

# The SentencePiece whitespace marker.
SPACE_MARK = "▁"


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a file like {default_name}, or set TOKENIZER_DIR"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


@dataclass
class PieceVocabulary:
    """The vocabulary of a SentencePiece model file."""

    model_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> PieceVocabulary:
        return cls(read_tokenizer_file(path, PIECE_MODEL_FILE))

    def __getstate__(self) -> dict:
        return {"model_file": self.model_file}

    def __len__(self) -> int:
        return len(self.processor)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """A processor loaded with the model's pieces and normalisation rules."""
        return SentencePieceProcessor(model_proto=self.model_file)

    @cached_property
    def ids(self) -> dict[str, int]:
        """The piece-to-id mapping, excluding control, unknown, unused and byte pieces."""
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        )
        return {model.id_to_piece(id_): id_ for id_ in normal_ids}

    @cached_property
    def byte_ids(self) -> list[int]:
        """The piece id for each byte value. Without byte fallback, all map to the unknown piece."""
        return [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    @cached_property
    def has_byte_fallback(self) -> bool:
        return self.processor.is_byte(self.byte_ids[0])

    @cached_property
    def is_unigram(self) -> bool:
        """Whether scores are unigram log-probabilities rather than BPE merge priorities."""
        try:
            self.processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True
