"""Test token IDs against the SentencePiece library and with encode/decode round trips."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendwatch.llm import pieces
from spendwatch.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from spendwatch.llm.queries import document_pieces
from spendwatch.llm.viterbi import PieceGraph, StreamingViterbi
from spendwatch.llm.vocabulary import PieceVocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_text,
    collect_sorted_records,
    read_records,
)

# Appending these bytes to a model file sets its type to unigram without changing pieces or scores.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"

BPE_VOCABULARY = PieceVocabulary.load()
UNIGRAM_VOCABULARY = PieceVocabulary(BPE_VOCABULARY.model_file + UNIGRAM_TYPE_OVERRIDE)
CODEC = PieceCodec(BPE_VOCABULARY)
GRAPH = PieceGraph(BPE_VOCABULARY)

FRAGMENTS = [
    "the",
    "ing",
    "a",
    "aa",
    " ",
    "   ",
    "=",
    "--",
    ".",
    "\r\n",
    "é",
    "▁",
    "漢",
    "\U0001f9a9",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(TEXTS)
def test_bpe_ids_match_sentencepiece_and_round_trip(text):
    token_ids = CODEC.encode(text)
    assert token_ids.tolist() == BPE_VOCABULARY.processor.encode(text)
    assert CODEC.decode(token_ids) == text.replace("▁", " ")


def test_unigram_encoding_finds_most_probable_segmentation():
    codec = PieceCodec(UNIGRAM_VOCABULARY)
    processor = UNIGRAM_VOCABULARY.processor
    rng = Random(15)
    assert UNIGRAM_VOCABULARY.is_unigram and not BPE_VOCABULARY.is_unigram
    for _ in range(100):
        text = generate_text(rng, 30).replace(" ", "", 20)
        token_ids, normalized, best_scores = (
            codec.encode(text).tolist(),
            processor.normalize(text),
            [0.0],
        )
        for end in range(1, len(normalized) + 1):
            valid_starts = (
                start
                for start in range(end)
                if normalized[start:end] in UNIGRAM_VOCABULARY.ids
            )
            best_scores.append(
                max(
                    best_scores[start]
                    + processor.get_score(UNIGRAM_VOCABULARY.ids[normalized[start:end]])
                    for start in valid_starts
                )
            )
        # SentencePiece sums scores in single precision, so its path may be slightly suboptimal.
        assert (
            sum(map(processor.get_score, token_ids))
            == best_scores[-1]
            >= sum(map(processor.get_score, processor.encode(text)))
        )
        assert codec.decode(token_ids) == text


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(TEXTS, max_size=6))
def test_streaming_viterbi_is_independent_of_chunk_boundaries(chunks):
    viterbi = StreamingViterbi(GRAPH)
    streamed_pieces = [
        piece for chunk in chunks for piece in viterbi.feed(chunk)
    ] + viterbi.feed("", final=True)
    assert streamed_pieces == StreamingViterbi(GRAPH).feed("".join(chunks), final=True)


@pytest.mark.parametrize(
    "text", [generate_text(Random(16), 2_000).replace(" ", ""), "=" * 5_000], ids=len
)
def test_streaming_buffer_is_bounded_for_text_without_spaces(text):
    viterbi = StreamingViterbi(GRAPH)
    chars_committed = 0
    for chars_read, character in enumerate(text, 1):
        chars_committed += sum(map(len, viterbi.feed(character)))
        assert chars_read - chars_committed == viterbi.undecided <= 4 * GRAPH.longest


def test_full_caches_do_not_change_token_ids(monkeypatch):
    for limit_name in ("_REMEMBERED_WORDS", "_REMEMBERED_PARTS", "_REMEMBERED_STEPS"):
        monkeypatch.setattr(pieces, limit_name, 4)
    codec = PieceCodec(BPE_VOCABULARY)
    text = generate_text(Random(17), 100).replace("a ", "a, ")
    assert [codec.encode(text).tolist() for _ in range(2)] == [
        BPE_VOCABULARY.processor.encode(text)
    ] * 2


def test_encode_decode_round_trip_preserves_documents(spark):
    encoded_df = encode_pieces(make_documents_df(spark, EDGE_CASE_TEXTS)).drop("text")
    assert column(decode_pieces(encoded_df), "text") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decode_handles_null_control_and_invalid_ids(spark):
    invalid_byte_id = BPE_VOCABULARY.byte_ids[0xFF]
    token_id_lists = [
        None,
        [],
        [1, BPE_VOCABULARY.ids["▁a"], 2],
        [None, -1, 0, len(BPE_VOCABULARY), invalid_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    assert column(decode_pieces(encoded_df.coalesce(1)), "text") == [
        "",
        "",
        "a",
        "�" * 5,
    ]


def test_job_matches_sentencepiece_for_every_document(spark, tiny_data):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_records(tiny_data, "documents")
    }
    rows = collect_sorted_records(document_pieces(spark, tiny_data))
    assert len(rows) == len(texts_by_id) and all(row["lossless"] for row in rows)
    assert all(
        row["token_ids"] == BPE_VOCABULARY.processor.encode(texts_by_id[row["doc_id"]])
        for row in rows
    )
