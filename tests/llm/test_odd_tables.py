"""Test all operators and stages on nulls, duplicates, column name collisions and empty tables."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from spendwatch.llm.credentials import redaction_edits, scan_secrets
from spendwatch.llm.decontamination import find_leaks
from spendwatch.llm.label_model import fit_label_model
from spendwatch.llm.language import fit_language_model, identify_language
from spendwatch.llm.line_dedup import dedup_lines
from spendwatch.llm.paragraph_dedup import dedup_paragraphs
from spendwatch.llm.pieces import encode_pieces
from spendwatch.llm.quality import apply_quality_rules, score_quality
from spendwatch.llm.simhash import near_duplicate_groups
from spendwatch.llm.token_counts import apply_edits, count_tokens
from spendwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from spendwatch.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_records,
)

# Intermediate and output column names used by the operators.
INTERNAL_COLUMN_NAMES = [
    "doc",
    "version",
    "row",
    "words",
    "lines",
    "root",
    "count",
    "key",
    "odd.`name",
]
OUTPUT_COLUMN_NAMES = [
    "Score",
    "leaks",
    "secrets",
    "kept",
    "votes",
    "removed_lines",
    "repeats",
    "n_tokens",
]


def languages(docs):
    return identify_language(docs, fit_language_model(docs, iterations=1))


def leaks(docs):
    return find_leaks(
        docs, docs.selectExpr("doc_id AS item_id", "left(text, 200) AS text")
    )


def toxicity(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    return score_toxicity(docs, fit_toxicity_model(docs, labels))


def quality(docs):
    return score_quality(
        votes_df := apply_quality_rules(docs), fit_label_model(votes_df)
    )


def redacted_counts(docs):
    return apply_edits(
        count_tokens(scan_secrets(docs)), redaction_edits(col("secrets"))
    )


OPERATORS = [
    languages,
    leaks,
    toxicity,
    quality,
    dedup_lines,
    encode_pieces,
    dedup_paragraphs,
    near_duplicate_groups,
    redacted_counts,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = Random(28)
    duplicate_text = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        duplicate_text,
        duplicate_text,
        "the same id",
        duplicate_text,
        None,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), -(2**63), 50, 50, 0, None, None]
    langs = [[None, "one", "two"][i % 3] for i in range(len(texts))]
    colliding_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, *OUTPUT_COLUMN_NAMES], pa.array(["mine"] * len(texts))
    )
    return materialize(
        make_documents_df(spark, texts, ids, lang=langs, **colliding_columns)
    )


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return materialize(odd_docs.limit(0))


@pytest.mark.parametrize("operator", OPERATORS)
def test_operator_returns_one_row_per_input_row(odd_docs, no_docs, operator):
    result_df = operator(odd_docs)
    rows = collect_sorted_records(result_df)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row["doc_id"] for row in collect_sorted_records(odd_docs)
    )
    assert len({col_name.lower() for col_name in result_df.columns}) == len(
        result_df.columns
    )
    assert {
        row.get(col_name, "mine") for row in rows for col_name in INTERNAL_COLUMN_NAMES
    } == {"mine"}
    first_row, second_row = (
        row | {"lang": None} for row in rows if row["doc_id"] == 50
    )
    assert first_row == second_row
    empty_result_df = operator(no_docs)
    assert empty_result_df.dtypes == result_df.dtypes and not empty_result_df.collect()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_input_columns(
    spark, tiny_data, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, tiny_data)
    assert result_df.dtypes == odd_docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert {
        row[col_name]
        for row in collect_sorted_records(result_df)
        for col_name in [*INTERNAL_COLUMN_NAMES, "Score", "leaks"]
    } == {"mine"}
    assert not stage(spark, no_docs, tiny_data).collect()
