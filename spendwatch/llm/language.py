"""Language identification using unigram models that share one public vocabulary.

Each language has its own probability for every piece. A text's likelihood is summed over all its
segmentations, which avoids bias towards any one language's preferred segmentation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from spendwatch.llm.frames import map_batches, share, sanitized_text, with_batch_results
from spendwatch.llm.lattice import PieceTrie, WordLattices
from spendwatch.llm.vocabulary import PieceVocabulary
from spendwatch.sources.folders import scratch_tables

UNDETERMINED = "und"

# Limits the size of the broadcast model, which holds one value per language and piece.
MAX_LANGUAGES = 500

# Probability mass spread uniformly, so an unseen piece never gives a language zero likelihood.
_SMOOTHING = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs[language, piece]`` and a prior for each language, in alphabetical order."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's most likely language and its posterior. Nulls are undetermined."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        if self.languages and is_valid.any():
            lattices = WordLattices(self.trie, texts.drop_null())
            log_joint = (
                lattices.log_likelihoods(self.log_probs) + self.log_priors[:, None]
            )
            labels[is_valid] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[is_valid] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return [labels, scores]


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    docs_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` by expectation-maximisation.

    At most ``docs_per_language`` distinct texts per language are sampled, by text hash. Executors
    compute the expected piece counts; only their totals are collected. Rows with no language or no
    letters are ignored, and if no rows remain the model has no languages.
    """
    trie = PieceTrie(PieceVocabulary.load(vocabulary_path))
    labelled = docs.select(
        col("lang").cast("string"), _text_with_letters().alias("text")
    ).dropna()
    counts_df = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    counts = dict(counts_df.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    priors = np.array(list(counts.values())) / max(sum(counts.values()), 1)
    uniform = np.full((len(counts), trie.size), -np.log(trie.size))
    model = LanguageModel(trie, list(counts), np.log(priors), uniform)
    if counts:
        with scratch_tables(docs.sparkSession) as save:
            sample = save(_sample_per_language(labelled, counts, docs_per_language))
            for _ in range(iterations):
                model = _run_em_step(model, sample)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score``, based only on each document's full text.

    A text that is null or has no letters gets ``und`` and 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Requires no shuffle.
    """
    broadcast_model = share(docs, model)
    return with_batch_results(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        _text_with_letters(),
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages in the model.
    """
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_allowed = col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    return predictions.where(is_allowed & (col("score") >= min_score)).select("row.*")


def _text_with_letters() -> Column:
    return when(col("text").rlike(r"\p{L}"), sanitized_text())


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the ``limit`` lowest-hash texts per language, ranking only about twice that many."""
    count = create_map(*(lit(x) for entry in counts.items() for x in entry))[
        col("lang")
    ]
    hash_fraction = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    candidates = labelled.where(hash_fraction * count < 2 * limit + 20).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy(hash_fraction))
    sample = (
        candidates.withColumn("rank", rank).where(col("rank") <= limit).drop("rank")
    )
    return sample.repartition(labelled.sparkSession.sparkContext.defaultParallelism)


def _run_em_step(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    broadcast_model = share(sample, model)

    def compute_expected_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current_model = broadcast_model.value
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_idx = current_model.languages.index(lang)
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                lattices = WordLattices(current_model.trie, texts)
                expected = lattices.expected_counts(current_model.log_probs[lang_idx])
                piece_ids = np.flatnonzero(expected)
                yield [
                    lang_idx * current_model.trie.size + piece_ids,
                    expected[piece_ids],
                ]

    partial_counts = map_batches(
        sample, compute_expected_counts, "cell long, expected double"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros_like(model.log_probs)
    counts.flat[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / model.trie.size
    return replace(model, log_probs=np.log(smoothed))
