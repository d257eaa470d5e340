"""Test language identification against brute-force segmentation and on held-out documents."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendwatch.llm import lattice
from spendwatch.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_identified_languages,
)
from spendwatch.llm.lattice import PieceTrie, WordLattices
from spendwatch.llm.queries import document_languages
from spendwatch.llm.vocabulary import SPACE_MARK, PieceVocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_words,
    collect_sorted_records,
    read_records,
)

VOCABULARY = PieceVocabulary.load()
TRIE = PieceTrie(VOCABULARY)
PIECE_IDS_BY_BYTES = {
    bytes([byte]): id_ for byte, id_ in enumerate(VOCABULARY.byte_ids)
} | {
    piece.replace(SPACE_MARK, " ").encode(): id_
    for piece, id_ in VOCABULARY.ids.items()
}
TEXTS = ["The other thing", "", "  été\tÜBER été ", "漢\U0001f600"]
ALPHABETS = {"latin": "abcdefghi", "greek": "αβγδεζηθι", "runes": "ᚠᚢᚦᚨᚱᚲᚷᚹᚺ"}


def enumerate_segmentations(data):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in PIECE_IDS_BY_BYTES:
            yield from (
                [PIECE_IDS_BY_BYTES[data[:end]], *suffix_ids]
                for suffix_ids in enumerate_segmentations(data[end:])
            )


def to_normalized_bytes(text):
    return "".join(f" {word}" for word in text.lower().split()).encode()


@pytest.mark.parametrize("cells", [16, 1 << 19])
def test_forward_algorithm_sums_over_all_segmentations(monkeypatch, cells):
    monkeypatch.setattr(lattice, "_LATTICE_CELLS", cells)
    log_probs = np.log(np.random.default_rng(1).dirichlet(np.ones(TRIE.size), size=2))
    expected = [
        [
            np.logaddexp.reduce(
                [
                    lang_log_probs[path].sum()
                    for path in enumerate_segmentations(to_normalized_bytes(text))
                ]
            )
            for text in TEXTS
        ]
        for lang_log_probs in log_probs
    ]
    actual = WordLattices(TRIE, pa.array(TEXTS)).log_likelihoods(log_probs)
    assert actual == pytest.approx(np.array(expected))


def test_expected_counts_weight_segmentations_by_posterior():
    log_probs = np.log(np.random.default_rng(2).uniform(0.1, 1, TRIE.size))
    expected = np.zeros(TRIE.size)
    for text in filter(None, TEXTS):
        paths = list(enumerate_segmentations(to_normalized_bytes(text)))
        weights = np.exp([log_probs[path].sum() for path in paths])
        for path, posterior in zip(paths, weights / weights.sum()):
            np.add.at(expected, path, posterior)
    assert WordLattices(TRIE, pa.array(TEXTS)).expected_counts(
        log_probs
    ) == pytest.approx(expected)


def test_accuracy_on_held_out_documents(spark, tiny_data):
    labels_by_id = {
        row["doc_id"]: row["lang"] for row in read_records(tiny_data, "documents")
    }
    rows = collect_sorted_records(document_languages(spark, tiny_data))
    is_correct = [
        row["lang_pred"] == labels_by_id[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(labels_by_id) and 0.25 < len(is_correct) / len(rows) < 0.42
    assert sum(is_correct) / len(is_correct) >= 0.97


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(3)
    languages = [*ALPHABETS] * 6
    texts = [
        " ".join(generate_words(rng, 30, ALPHABETS[language])) for language in languages
    ]
    docs = make_documents_df(
        spark, [*texts, None, "abc"], lang=[*languages, "empty", None]
    )
    return fit_language_model(docs, docs_per_language=4, iterations=1)


def test_learns_out_of_vocabulary_scripts_via_byte_fallback(spark, model):
    docs = make_documents_df(spark, ["ᚦᚨᚱ ᚠᚢ", "ΒΑΔΕ", "abc " * 300 + "αβγδ " * 5_000])
    assert model.languages == sorted(ALPHABETS)
    assert column(identify_language(docs, model), "lang_pred") == [
        "runes",
        "greek",
        "greek",
    ]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    for row in collect_sorted_records(identify_language(docs, model)):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter == (0 < row["score"] <= 1)
    filtered_df = filter_identified_languages(
        make_documents_df(spark, ["123", "αβγ", "abc"]), model, languages=["greek"]
    )
    assert collect_sorted_records(filtered_df) == [{"doc_id": 1, "text": "αβγ"}]


def test_ties_resolve_to_first_language():
    model = LanguageModel(
        TRIE, ["a", "b"], np.zeros(2), np.full((2, TRIE.size), -math.log(TRIE.size))
    )
    assert [values.tolist() for values in model.predict(pa.array(["word"]))] == [
        ["a"],
        [0.5],
    ]


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, ["some text"], lang=pa.nulls(1, pa.string()))
    assert column(identify_language(docs, fit_language_model(docs)), "lang_pred") == [
        "und"
    ]
