"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
including extra ones. Every stage returns an empty DataFrame for empty input and accepts nulls in
any column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spendwatch.llm.decontamination import drop_contaminated
from spendwatch.llm.language import fit_language_model, filter_identified_languages
from spendwatch.llm.line_dedup import drop_repeated_lines
from spendwatch.llm.pieces import encode_pieces
from spendwatch.llm.simhash import drop_near_duplicates
from spendwatch.sources.datasets import Dataset
from spendwatch.sources.folders import materialize, scratch_tables


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified by a language ID model fit on the corpus's labels.

    Null texts and texts with no letters are dropped. Unlabelled documents can still be kept, but
    if the corpus has no labels at all, no language is learned and every document is dropped.
    """
    return filter_identified_languages(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that contain only such lines.

    Rows with the same id and text count as one document and are all passed to the next stage.
    ``n_chars``, if present, is recomputed from the cleaned text.
    """
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain part of a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, and flag whether they round-trip."""
    return encode_pieces(docs, verify=True).drop("text")


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = Dataset(spark, sf_dir).table("documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as save:
        for _, stage in upstream_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
