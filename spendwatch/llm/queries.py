"""Jobs that each apply a corpus operator to the full ``documents`` table of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    sort_array,
    transform,
)

from spendwatch.llm.credentials import STRONG_DETECTORS, redaction_edits, scan_secrets
from spendwatch.llm.decontamination import find_leaks
from spendwatch.llm.language import fit_language_model, identify_language
from spendwatch.llm.line_dedup import dedup_lines
from spendwatch.llm.paragraph_dedup import dedup_paragraphs
from spendwatch.llm.pieces import encode_pieces
from spendwatch.llm.quality import quality_report
from spendwatch.llm.simhash import near_duplicate_groups
from spendwatch.llm.token_counts import apply_edits, count_tokens
from spendwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from spendwatch.sources.datasets import Dataset

TOXICITY_THRESHOLD = 0.7


def _is_holdout() -> Column:
    """Flag the third of rows held out from training, selected by a checksum of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("documents")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = _load_documents(spark, data_dir)
    predictions = identify_language(
        docs, fit_language_model(docs.where(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of strong-detector findings.

    Strong findings are those that need no supporting context.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]
    credentials = array_distinct(array_compact("secrets.credential"))
    return scan_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(credentials).cast("long").alias("n_credentials"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``benchmark`` items found in each document, with their positions."""
    benchmark = Dataset(spark, data_dir).table("benchmark")
    return find_leaks(_load_documents(spark, data_dir), benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        "leaks",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences.

    The model is trained on ``labels``, excluding the holdout set.
    """
    docs = _load_documents(spark, data_dir)
    labels = Dataset(spark, data_dir).table("labels")
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.where(~_is_holdout()))
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, filter result and probability of being good quality."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    report = quality_report(_load_documents(spark, data_dir))
    return report.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, and list the removed lines."""
    return dedup_lines(_load_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    encoded = encode_pieces(_load_documents(spark, data_dir), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Remove paragraphs that appear in an earlier document, and list their source documents."""
    removed = F.filter("repeats", lambda repeat: repeat["removed"])
    return dedup_paragraphs(_load_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        size("repeats").cast("long").alias("n_repeated"),
        size(removed).cast("long").alias("n_removed"),
        sort_array(array_distinct(removed["source_id"])).alias("source_doc_ids"),
        "repeats",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after redacting secrets."""
    counts_df = count_tokens(scan_secrets(_load_documents(spark, data_dir)))
    redacted_df = apply_edits(
        counts_df.withColumn("before", col("n_tokens")), redaction_edits(col("secrets"))
    )
    return redacted_df.select(
        "doc_id",
        col("before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_redacted"),
        size("secrets").cast("long").alias("n_secrets"),
        "reencoded_chars",
    )
