"""Test quality metrics, the label model and the resulting filtering decisions."""

import itertools
import math
from random import Random

import pytest
from pyspark.sql.functions import col

from spendwatch.llm.label_model import LabelModel
from spendwatch.llm.quality import quality_report, vote
from spendwatch.llm.queries import document_quality
from spendwatch.llm.queries_sql import QUALITY_MEASURES
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_text,
    collect_sorted_records,
    read_records,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference_implementation(spark):
    rng = Random(12)
    fragments = ["a ", "a ", "a\n", "b\t", "#\U0001f600 ", " \n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(80)),
    ]
    phrase = generate_text(rng, 5)
    texts += [f"{phrase} {generate_text(rng, size)} {phrase}" for size in (39, 40)]
    rows = collect_sorted_records(quality_report(make_documents_df(spark, texts)))
    for text, row in zip(texts, rows, strict=True):
        assert reference_quality_metrics(text).items() <= row.items()
        assert 0 <= row["quality"] <= 1 and not (row["kept"] and row["base_failed"])
    assert [row["base_failed"] for row in rows[-2:]] == [True, False]


def test_job_matches_sql_and_agrees_with_held_out_labels(spark, small_data):
    report = document_quality(spark, small_data)
    assert_matches_sql(report.drop("kept", "quality"), QUALITY_MEASURES, small_data)
    predictions = {
        row["doc_id"]: row["kept"]
        for row in collect_sorted_records(report.where("NOT base_failed"))
    }
    labels = [
        row
        for row in read_records(small_data, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.98 * len(labels)


def test_label_model_recovers_accuracies_from_votes_alone():
    true_accuracies = {"a": 0.95, "b": 0.8, "c": 0.7, "coin": 0.5}
    prior = 0.7
    abstain_rate = 0.3

    def compute_likelihood(votes, label):
        vote_probs = (
            accuracy if rule_vote == label else 1 - accuracy
            for rule_vote, accuracy in zip(votes, true_accuracies.values())
            if rule_vote
        )
        return math.prod(vote_probs) * math.prod(
            1 - abstain_rate if rule_vote else abstain_rate for rule_vote in votes
        )

    pattern_counts = {
        votes: round(
            1e7
            * (
                prior * compute_likelihood(votes, 1)
                + (1 - prior) * compute_likelihood(votes, -1)
            )
        )
        for votes in itertools.product((-1, 0, 1), repeat=len(true_accuracies))
    }
    model = LabelModel(0.5, dict.fromkeys(true_accuracies, 0.8))
    for _ in range(500):
        model = model.refit(pattern_counts)
    assert model.prior == pytest.approx(prior, abs=0.01)
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.01)


def test_unreliable_rule_is_outvoted(spark):
    rng, word_count = Random(13), col("n_words")
    rules = {
        name: vote(good=word_count >= 50, bad=word_count < 50)
        for name in ("one", "two")
    }
    rules["arbitrary"] = vote(bad=word_count % 2 == 0)
    sizes = range(10, 90)
    report = quality_report(
        make_documents_df(spark, [generate_text(rng, size) for size in sizes]), rules
    )
    assert column(report, "kept") == [size >= 50 for size in sizes]
