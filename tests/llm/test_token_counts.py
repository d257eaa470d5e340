"""Test incremental token counts against re-encoding the full edited text. The password is fake."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from spendwatch.llm.queries import token_counts_after_redaction
from spendwatch.llm.token_counts import apply_edits, count_tokens
from spendwatch.llm.token_tree import Edit, LeafCounter, TokenTree
from spendwatch.llm.vocabulary import BYTE_RANKS_FILE, read_tokenizer_file
from spendwatch.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_text,
    collect_sorted_records,
    read_records,
)

# Load the same vocabulary in an independent library that does not split text into tree leaves.
REFERENCE_TOKENIZER = Tokenizer.from_buffer(
    read_tokenizer_file(None, "byte_bpe_50k.json")
)
REFERENCE_TOKENIZER.encode_special_tokens = True
COUNTERS = [
    LeafCounter(read_tokenizer_file(None, BYTE_RANKS_FILE), size)
    for size in (1, 5, 128)
]

FRAGMENTS = [
    "it",
    "'",
    "s",
    "'ll",
    "re",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\xa0",
    "1",
    "23",
    ".",
    "!?",
    "é",
    "漢",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def tokens_in(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


def make_edits_column(*edits):
    structs = ", ".join(f"struct{edit}".replace("None", "NULL") for edit in edits)
    return expr(f"array({structs})").cast(
        "array<struct<start int, end int, replacement string>>"
    )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(TEXTS, st.integers(0, len(COUNTERS) - 1), st.data())
def test_token_count_is_exact_after_successive_edits(text, counter_index, data):
    counter = COUNTERS[counter_index]
    tree = TokenTree.of(text, counter)
    for _ in range(4):
        assert (tree.total, tree.chars[1]) == (tokens_in(text), len(text))
        offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
        edits = [
            Edit(start, end, data.draw(TEXTS))
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        edited_text, _ = tree.edit(text, edits, counter)
        for start, end, replacement in reversed(edits):
            text = text[:start] + replacement + text[end:]
        assert edited_text == text


def test_edit_reencodes_only_nearby_leaves():
    text = generate_text(Random(27), 20_000)
    counter = COUNTERS[-1]
    tree = TokenTree.of("", counter)
    text, _ = tree.edit("", [Edit(0, 0, text)], counter)
    text, reencoded_chars = tree.edit(text, [Edit(60_000, 60_003, " new ")], counter)
    assert reencoded_chars < 3 * counter.leaf_chars and tree.total == tokens_in(text)


def test_materialized_trees_support_further_edits(spark):
    counts_df = materialize(count_tokens(make_documents_df(spark, EDGE_CASE_TEXTS)))
    assert column(counts_df, "n_tokens") == list(map(tokens_in, EDGE_CASE_TEXTS))
    edited_df = apply_edits(
        apply_edits(counts_df, make_edits_column((0, 1, "ab"))),
        make_edits_column((1, 1, " ")),
    )
    expected = ["a b" + (text or "")[1:] for text in EDGE_CASE_TEXTS]
    assert [
        (row["text"], row["n_tokens"]) for row in collect_sorted_records(edited_df)
    ] == [(text, tokens_in(text)) for text in expected]


def test_apply_edits_handles_malformed_edits_and_stale_trees(spark):
    stale_df = count_tokens(make_documents_df(spark, ["short"])).withColumn(
        "text", lit("0123456789")
    )
    malformed_edits = make_edits_column(
        (8, 99, "Z"),
        (3, 6, "b"),
        (2, 4, "a"),
        (-5, 1, None),
        (7, 6, "x"),
        (None, 2, "y"),
    )
    (row,) = collect_sorted_records(apply_edits(stale_df, malformed_edits))
    assert (row["text"], row["n_tokens"]) == ("1a67Z", tokens_in("1a67Z"))


def test_job_counts_tokens_before_and_after_redaction(spark, tiny_data, folder):
    texts = [
        "use password=madeup123456 now",
        *(row["text"] for row in read_records(tiny_data, "documents")),
    ]
    (folder / "documents").write_rows(make_documents_df(spark, texts))
    rows = collect_sorted_records(token_counts_after_redaction(spark, folder.path))
    assert [row["n_tokens"] for row in rows] == list(map(tokens_in, texts))
    assert rows[0]["n_tokens_redacted"] == tokens_in("use [REDACTED] now")
    assert all((row["reencoded_chars"] > 0) == (row["n_secrets"] > 0) for row in rows)
