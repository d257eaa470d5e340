"""Exact token counts, updated incrementally on edits without re-encoding whole documents.

`count_tokens` encodes each text once and adds a small segment tree that can be stored with the
corpus. `apply_edits` updates the text, tree and count together, and can be applied repeatedly.
"""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spendwatch.llm.frames import share, sanitized_text, with_row_results
from spendwatch.llm.token_tree import Edit, LeafCounter, TokenTree
from spendwatch.llm.vocabulary import BYTE_RANKS_FILE, read_tokenizer_file

LEAF_CHARS = 128

_COUNTS_SCHEMA = "n_tokens long, token_tree struct<chars array<int>, tokens array<int>>"


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, *, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` for each full text, using a byte-level BPE rank file.

    Special tokens are encoded as ordinary text. A null or empty text has 0 tokens. Only the text
    column is read, so IDs may be null or duplicated, and no shuffle is needed.
    """
    counter = _broadcast_counter(docs, ranks_path, leaf_chars)

    def count_row_tokens(text: str) -> tuple:
        tree = TokenTree.of(text, counter.value)
        return tree.total, vars(tree)

    return with_row_results(docs, count_row_tokens, _COUNTS_SCHEMA, sanitized_text())


def apply_edits(
    counts_df: DataFrame,
    edits: Column,
    ranks_path: str | None = None,
    *,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply text edits to the output of `count_tokens`, updating ``n_tokens`` and ``token_tree``.

    ``edits`` is an array of ``(start, end, replacement)`` in any order, with code point offsets
    into the current text. Adds ``reencoded_chars``, the number of characters that were re-encoded.

    Out-of-range offsets are clamped to the text. Edits with a null offset or with ``end < start``
    are ignored, and a null replacement deletes the span. Overlapping edits are merged, keeping the
    first one's replacement. A null text is treated as empty. If a row's tree is missing or does not
    match the text length, it is rebuilt from scratch.
    """
    counter = _broadcast_counter(counts_df, ranks_path, leaf_chars)

    def edit_row(
        text: str, stored_tree: dict | None, raw_edits: list[dict | None] | None
    ) -> tuple:
        is_valid = bool(
            stored_tree
            and stored_tree["chars"]
            and stored_tree["chars"][1] == len(text)
        )
        tree = (
            TokenTree(**stored_tree) if is_valid else TokenTree.of(text, counter.value)
        )
        edited, reencoded = tree.edit(
            text, _disjoint_edits(raw_edits or [], len(text)), counter.value
        )
        return edited, tree.total, vars(tree), reencoded if is_valid else len(edited)

    schema = f"text string, {_COUNTS_SCHEMA}, reencoded_chars long"
    return with_row_results(
        counts_df, edit_row, schema, sanitized_text(), col("token_tree"), edits
    )


def _disjoint_edits(raw_edits: list[dict | None], length: int) -> list[Edit]:
    parsed = [
        (edit["start"], edit["end"], edit["replacement"] or "")
        for edit in raw_edits
        if edit
    ]
    valid_edits = [
        Edit(min(max(start, 0), length), min(max(end, 0), length), replacement)
        for start, end, replacement in parsed
        if start is not None and end is not None and start <= end
    ]
    edits: list[Edit] = []
    for edit in sorted(valid_edits, key=lambda edit: (edit.start, edit.end)):
        if edits and edit.start < edits[-1].end:
            edits[-1] = edits[-1]._replace(end=max(edit.end, edits[-1].end))
        else:
            edits.append(edit)
    return edits


def _broadcast_counter(
    df: DataFrame, path: str | None, leaf_chars: int
) -> Broadcast[LeafCounter]:
    if leaf_chars < 1:
        raise ValueError("a leaf needs at least one character")
    counter = LeafCounter(read_tokenizer_file(path, BYTE_RANKS_FILE), leaf_chars)
    return share(df, counter)
