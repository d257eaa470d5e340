"""Test toxicity model training and scoring, using made-up words as toxic terms."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendwatch.llm.noisy_or import Bags, fit_noisy_or
from spendwatch.llm.queries import document_toxicity
from spendwatch.llm.toxicity import (
    CueVocabulary,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_words,
    collect_sorted_records,
    read_records,
)

NON_TOXIC_WORDS = generate_words(Random(9), 200, "abcdefghij")


def generate_sentence(rng, *extra_words):
    return " ".join([*rng.choices(NON_TOXIC_WORDS, k=6), *extra_words]) + "."


def make_labels_df(spark, ids, labels):
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "toxic": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def test_sentence_scores_combine_by_noisy_or():
    model = ToxicityModel(
        CueVocabulary([" zork ", " quux"]), np.array([3.0, 4.0]), bias=-3.0
    )
    score, toxic_spans = model.judge(
        "Fine zorks. A ZORK, a zork!  quuxes\n", min_sentence_score=0.5
    )
    sentence_probs = [1 / (1 + math.exp(-log_odds)) for log_odds in (-3, 0, 1)]
    assert score == pytest.approx(1 - math.prod(1 - prob for prob in sentence_probs))
    assert toxic_spans == [
        (12, 27, pytest.approx(0.5)),
        (29, 35, pytest.approx(sentence_probs[2])),
    ]


def test_instance_probabilities_are_recovered_from_bag_labels():
    rng = np.random.default_rng(10)
    true_probs = np.array([0.9, 0.3, 0.0])
    num_bags = 3_000
    bag_ids, feature_ids = np.nonzero(rng.random((num_bags, 3)) < 0.4)
    labels = (
        np.bincount(
            bag_ids, rng.random(len(bag_ids)) < true_probs[feature_ids], num_bags
        )
        > 0
    )
    bags = Bags(
        labels,
        np.full(num_bags, 10),
        bag_ids,
        instance=feature_ids,
        feature=feature_ids,
    )
    weights, bias = fit_noisy_or(bags, suspicion=np.full(3, 0.5))
    assert 1 / (1 + np.exp(-bias - weights)) == pytest.approx(true_probs, abs=0.04)


def test_label_noise_does_not_inflate_long_document_scores():
    rng = np.random.default_rng(30)
    empty_ids = np.zeros(0, np.int64)
    bags = Bags(rng.random(2_000) < 0.05, rng.geometric(0.02, 2_000), *[empty_ids] * 3)
    _, bias = fit_noisy_or(bags, suspicion=np.zeros(0))
    assert 10_000 * math.exp(bias) < 0.2


def test_model_trained_on_document_labels_locates_toxic_sentence(spark):
    rng = Random(11)
    toxic_words = ["zork", *(f"quux{suffix}" for suffix in "abcdefgh")]
    labels = [int(i % 4 == 0) for i in range(240)]
    injected_words = [
        [rng.choice(toxic_words[:1] * 8 + toxic_words)] * is_toxic
        for is_toxic in labels
    ]
    texts = [
        f"{generate_sentence(rng)} {generate_sentence(rng, *words)} {generate_sentence(rng)}"
        for words in injected_words
    ]
    docs = make_documents_df(
        spark, [*texts, texts[0], None, "zork"], [*range(240), 0, 240, None]
    )
    labels_df = make_labels_df(
        spark, [*range(240), 0, 1, 240, None], [*labels, 0, None, 1, 0]
    )
    model = fit_toxicity_model(docs, labels_df)

    long_clean_text = " ".join(generate_sentence(rng) for _ in range(2_000))
    toxic_sentence = generate_sentence(rng, "quuxzz")
    eval_texts = [
        f"{long_clean_text} {toxic_sentence} {generate_sentence(rng)}",
        "ZORK!",
        long_clean_text,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_records(
        score_toxicity(make_documents_df(spark, eval_texts), model)
    )
    assert [row["score"] >= 0.7 for row in rows] == [True, True] + [False] * (
        len(eval_texts) - 2
    )
    assert [
        eval_texts[0][span["start"] : span["end"]] for span in rows[0]["offending"]
    ] == [toxic_sentence]
    assert [row["score"] for row in rows if not row["text"]] == [0.0, 0.0]


@pytest.mark.parametrize("bound", [{"max_docs": 0}, {"max_chars": 1}, {}])
def test_scores_are_near_zero_without_toxic_training_examples(spark, bound):
    docs = make_documents_df(spark, ["zork", "fine"])
    model = fit_toxicity_model(
        docs, make_labels_df(spark, [0, 1], [len(bound), 0]), **bound
    )
    assert max(column(score_toxicity(docs, model), "score")) < 0.01


def test_recall_and_precision_on_held_out_documents(spark, small_data):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_records(small_data, "labels")
    }
    rows = collect_sorted_records(document_toxicity(spark, small_data))
    label_pred_pairs = [
        (labels_by_id[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    true_positives = label_pred_pairs.count((1, 1))
    assert true_positives / (true_positives + label_pred_pairs.count((1, 0))) >= 0.7
    assert true_positives / (true_positives + label_pred_pairs.count((0, 1))) >= 0.9
