"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A logistic model scores each sentence from its cues (words and word stems). A document is toxic if
any sentence is, so scores are combined with noisy-OR: ``1 - prod(1 - p)``. Training through that
product attributes the label to the sentences that explain it, and benign text does not dilute the
score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    log,
    when,
    xxhash64,
)

from spendwatch.llm.frames import (
    map_batches,
    rows_in,
    share,
    sanitized_text,
    with_row_results,
)
from spendwatch.llm.noisy_or import Bags, fit_noisy_or
from spendwatch.llm.strings import fold_case
from spendwatch.sources.folders import scratch_tables

_STEM_LENGTHS = range(3, 9)

# Log-likelihood ratio at which a cue's association with the label is significant at about 0.01%.
_MIN_EVIDENCE = 7.0

_SENTENCE_BREAK = re.compile(r"[.!?]\s+|[\n。！？]\s*")
_NOT_WORD = re.compile(r"[^\w ]")

_SCORES_SCHEMA = (
    "score double, offending array<struct<start int, end int, score double>>"
)


def _normalize_text(text: str) -> str:
    """Lowercase a text, replace non-word characters with spaces and pad both ends with a space."""
    return f" {_NOT_WORD.sub(' ', fold_case(text))} "


def _extract_cues(text: str) -> set[str]:
    """Return a text's words as ``" word "`` and their stems as ``" wor"``."""
    words = {f" {word} " for word in _normalize_text(text).split()}
    return words.union(
        *({word[: length + 1] for word in words} for length in _STEM_LENGTHS)
    )


@dataclass
class CueVocabulary:
    """The words and stems used as model features."""

    patterns: list[str]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for cue_id, pattern in enumerate(self.patterns):
            automaton.add_word(pattern, cue_id)
        automaton.make_automaton()
        return automaton

    def find(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return the sentence boundaries and distinct (sentence, cue) pairs as two index arrays."""
        breaks = (match.end() for match in _SENTENCE_BREAK.finditer(text))
        boundaries = sorted({0, *breaks, len(text)})
        matches = (
            list(self._automaton.iter(_normalize_text(text))) if self.patterns else []
        )
        ends, cue_ids = np.array(matches, np.int64).reshape(-1, 2).T
        # Offset end - 2 falls inside the matched word, even if the match ends with a space.
        sentence_ids = np.searchsorted(boundaries, ends - 2, "right") - 1
        stride = max(len(self.patterns), 1)
        return boundaries, *np.divmod(
            np.unique(sentence_ids * stride + cue_ids), stride
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model: a sentence's toxicity log-odds are ``bias`` plus its cues' weights."""

    cues: CueVocabulary
    weights: np.ndarray
    bias: float

    def judge(self, text: str, min_sentence_score: float) -> tuple[float, list[tuple]]:
        """Return the text's score and the start, end and score of each offending sentence."""
        boundaries, sentence_ids, cue_ids = self.cues.find(text)
        log_odds = self.bias + np.bincount(
            sentence_ids, self.weights[cue_ids], len(boundaries) - 1
        )
        hazards = np.logaddexp(0, log_odds)
        scores = -np.expm1(-hazards)
        offending = []
        for idx in np.flatnonzero(scores >= min_sentence_score):
            start, end = boundaries[idx : idx + 2]
            offending.append(
                (start, start + len(text[start:end].rstrip()), scores[idx])
            )
        return abs(np.expm1(-hazards.sum())), offending


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_docs: int = 30_000,
    max_chars: int = 150_000_000,
    max_cues: int = 2000,
) -> ToxicityModel:
    """Fit a sentence-level model from ``labels``, with columns ``doc_id`` and ``toxic`` (1 or 0).

    Training uses a hash-based sample of at most ``max_docs`` labelled documents and ``max_chars``
    total characters. Executors select the ``max_cues`` words and stems most associated with the
    label and match them in the sentences; only those matches are collected to the driver.

    Null labels, IDs and texts are ignored. Duplicate texts count once, and as toxic if any copy is
    labelled toxic. With no toxic examples, the model scores everything close to 0.
    """
    with scratch_tables(docs.sparkSession) as save:
        sample = _limit_total_chars(
            save(_labelled_sample(docs, labels, max_docs)), max_chars
        )
        priors = _cue_priors(_select_cues(sample, max_cues))
        bags = _collect_bags(sample, cues := CueVocabulary(list(priors)))
    return ToxicityModel(cues, *fit_noisy_or(bags, np.array(list(priors.values()))))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, min_sentence_score: float = 0.5
) -> DataFrame:
    """Add each text's ``score``, and its ``offending`` sentences as ``(start, end, score)``.

    Offsets are in code points, and ends are exclusive. A null or empty text has no sentences and
    scores 0. Only the text column is read, so IDs may be null or duplicated, and no shuffle is
    needed.
    """
    broadcast_model = share(docs, model)
    return with_row_results(
        docs,
        lambda text: broadcast_model.value.judge(text, min_sentence_score),
        _SCORES_SCHEMA,
        sanitized_text(),
    )


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .where(col("text") != "")
    )
    deduped_docs = texts.groupBy("doc_id", "toxic").agg(
        F.min(sanitized_text()).alias("text")
    )
    distinct_texts = deduped_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return distinct_texts.withColumns(
        {"draw": xxhash64("text"), "chars": F.length("text")}
    )


def _limit_total_chars(sample: DataFrame, max_chars: int) -> DataFrame:
    """Keep the first documents, ordered by the ``draw`` hash, that fit within ``max_chars``."""
    sizes = sorted(sample.select("draw", "chars").collect())
    totals = accumulate(row.chars for row in sizes)
    cutoff = next(
        (row.draw for row, total in zip(sizes, totals) if total > max_chars), None
    )
    return sample if cutoff is None else sample.where(col("draw") < cutoff)


def _select_cues(sample: DataFrame, max_cues: int) -> list[tuple[str, float, float]]:
    """Select the cues most associated with the toxic label.

    Each is returned with its log-likelihood ratio and smoothed toxic rate.
    """

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            doc_freq, toxic_freq = Counter(), Counter()
            for text, is_toxic in rows_in(batch):
                doc_freq.update(cues := _extract_cues(text))
                toxic_freq.update(cues if is_toxic else ())
            yield [
                list(doc_freq),
                list(doc_freq.values()),
                [toxic_freq[cue] for cue in doc_freq],
            ]

    def llr_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    n_docs, n_toxic = sample.agg(count("*"), count_if("toxic")).first()
    base_rate = (n_toxic + 1) / (n_docs + 2)
    counts = map_batches(
        sample.select("text", "toxic"), count_cues, "cue string, docs int, toxic int"
    )
    doc_count = F.sum("docs")
    toxic_count = F.sum("toxic")
    llr = llr_term(toxic_count, doc_count * base_rate) + llr_term(
        doc_count - toxic_count, doc_count * (1 - base_rate)
    )
    cue_stats = counts.groupBy("cue").agg(
        when(toxic_count > doc_count * base_rate, llr).alias("evidence"),
        (toxic_count + 1) / (doc_count + 2),
    )
    significant = cue_stats.where(col("evidence") >= _MIN_EVIDENCE)
    return significant.orderBy(desc("evidence"), desc(F.length("cue")), "cue").take(
        max_cues
    )


def _cue_priors(ranked_cues: list[tuple[str, float, float]]) -> dict[str, float]:
    """Assign each cue a prior toxicity probability.

    Among cues that can match the same word, the top-ranked one gets its toxic rate; the rest start
    at 0 and refine it. A toxic stem may be benign as a whole word, so that word is added as a cue.
    """
    priors: dict[str, float] = {}
    for cue, _, toxic_rate in ranked_cues:
        if not any(cue.startswith(other) or other.startswith(cue) for other in priors):
            priors[cue] = toxic_rate
    all_cues = [
        *(cue for cue, _, _ in ranked_cues),
        *(f"{stem.rstrip()} " for stem in priors),
    ]
    return dict.fromkeys(all_cues, 0.0) | priors


def _collect_bags(sample: DataFrame, cues: CueVocabulary) -> Bags:
    """Collect training bags, encoding each match as a cue ID and a first-in-sentence flag."""

    def extract_features(text: str) -> tuple:
        boundaries, sentence_ids, cue_ids = cues.find(text)
        return len(boundaries) - 1, np.diff(sentence_ids, prepend=-1) > 0, cue_ids

    cue_id_type = "short" if len(cues.patterns) <= np.iinfo(np.int16).max else "int"
    schema = f"size long, opens array<boolean>, cues array<{cue_id_type}>"
    features_df = with_row_results(sample, extract_features, schema, col("text")).drop(
        "text"
    )
    table = features_df.toArrow().sort_by("draw")
    n_matches = pc.list_value_length(table["cues"]).to_numpy()
    cum_sentences = np.append(0, pc.list_flatten(table["opens"]).to_numpy()).cumsum()
    return Bags(
        labels=table["toxic"].to_numpy(),
        sizes=table["size"].to_numpy(),
        bag=np.repeat(np.arange(len(table), dtype=np.int32), n_matches),
        instance=cum_sentences[1:]
        - np.repeat(cum_sentences[np.cumsum(n_matches) - n_matches] + 1, n_matches),
        feature=pc.list_flatten(table["cues"]).to_numpy().astype(np.intp),
    )
