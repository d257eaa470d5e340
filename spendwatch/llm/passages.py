"""Detection of repeated passages that are not delimited by line breaks.

A passage pasted into running text is a small part of its line, so comparing lines would miss it.
Instead, each window of words is keyed by the minimum hash of its long shingles: a sliding MinHash,
known as winnowing (Schleimer, Wilkerson and Aiken, 2003). Equal windows get equal keys, and
adjacent windows usually share a key, so few keys are shuffled and no repeated window is missed.
Only the windows around a recurring key are then compared, each by a hash of all its words.

These keys are called *anchors*. Most are *plain*: they have few occurrences, none in a tandem
repeat (a phrase repeated back to back). All windows of a plain anchor are matched in one task, with
one row per occurrence. The rest use one row per window and are matched with an aggregate and a
join, which Spark can distribute however skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    collect_list,
    collect_set,
    count_if,
    flatten,
    get,
    inline,
    lag,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from spendwatch.llm.arrays import concat_ranges, run_starts, window_hashes
from spendwatch.llm.frames import DOC_KEY, Materializer, map_batches, rows_in
from spendwatch.llm.shingles import word_hashes
from spendwatch.sources.folders import scratch_tables

_MAX_PLAIN_OCCURRENCES = 256

_SPAN_COLUMNS = [*DOC_KEY, "first_word", "end_word"]
_SPAN_SCHEMA = "doc long, version long, first_word int, end_word int"
_SOURCE_SPAN_COLUMNS = [f"source_{name}" for name in _SPAN_COLUMNS]

# The windows from ``word`` to ``last`` first occur in the source, offset by ``shift`` words.
_MATCH_SCHEMA = "doc long, version long, word int, last int, source_doc long, source_version long, shift int"


def find_repeated_passages(
    docs: DataFrame, min_words: int, save: Materializer
) -> DataFrame:
    """Return each document's ``passages``: repeated sequences of at least ``min_words`` words.

    ``docs`` must have the `DOC_KEY` columns and a non-null ``text``. Each passage is a
    ``(first_word, end_word, copied)`` struct, where ``copied`` marks the later occurrence. Each
    window of ``min_words`` words is matched only with its first occurrence and is reported at both
    locations, so a passage in a million documents costs a million matches.
    """
    shingle_words = (min_words + 1) // 2
    with scratch_tables(docs.sparkSession) as save_temp:
        anchors = save_temp(_extract_anchors(docs, shingle_words, min_words))
        count = F.count("*")
        is_plain = (count <= _MAX_PLAIN_OCCURRENCES) & (F.max(size("echoes")) == 0)
        anchor_stats = anchors.groupBy("key").agg(
            count.alias("places"), is_plain.alias("plain")
        )
        recurring = save_temp(anchor_stats.where(F.col("places") > 1).drop("places"))
        positions = [
            collect_list(when(F.col("plain"), F.col("word"))).alias("plain"),
            flatten(collect_list(when(~F.col("plain"), _occurrence_positions()))).alias(
                "others"
            ),
        ]
        candidates = save(
            anchors.join(recurring, "key").groupBy(*DOC_KEY).agg(*positions)
        )
    windows = save(_windows(docs.join(candidates, DOC_KEY), shingle_words, min_words))
    matches = _matches_by_anchor(
        windows.where(F.col("anchor").isNotNull())
    ).unionByName(
        _matches_by_window(windows.where(F.col("anchor").isNull()), min_words, save)
    )

    def build_span(columns: list[str], copied: bool) -> Column:
        return struct(*columns, lit(copied)).cast(
            f"struct<{_SPAN_SCHEMA}, copied boolean>"
        )

    span_pair = array(
        build_span(_SPAN_COLUMNS, copied=True),
        build_span(_SOURCE_SPAN_COLUMNS, copied=False),
    )
    return _group_by_document(
        _merge_adjacent_matches(matches, min_words).select(inline(span_pair))
    )


def winnow(
    words: np.ndarray, shingle_words: int, window_words: int
) -> tuple[np.ndarray, ...]:
    """Return the hash and position of each shingle that is minimal in a window of hashed words."""
    shingles = window_hashes(words, shingle_words)
    positions = _sliding_argmin(shingles, window_words - shingle_words + 1)
    positions = positions[run_starts(positions)]
    return shingles[positions].view(np.int64), positions


def _sliding_argmin(shingles: np.ndarray, span: int) -> np.ndarray:
    """Return the position of the leftmost minimum in every ``span`` consecutive shingles."""
    argmin, covered = np.arange(len(shingles)), 1
    while covered < span:
        step = min(covered, span - covered)
        left, right = shingles[:-step], shingles[step:]
        argmin = np.where(right < left, argmin[step:], argmin[:-step])
        shingles = np.minimum(left, right)
        covered = covered + step
    return argmin


def _places(
    docs: DataFrame, extract_keys: Callable[..., tuple], min_gap: int
) -> DataFrame:
    """Return one row per occurrence of a ``key``, with its ``word`` position.

    ``extract_keys`` is called with each document's columns other than `DOC_KEY`. In a tandem
    repeat, a key recurs in fewer than ``min_gap`` words. Those repetitions are collapsed into one
    occurrence, with the later positions listed in ``echoes``.
    """

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            keys, positions = zip(
                *starmap(extract_keys, rows_in(batch.drop_columns(DOC_KEY)))
            )
            row_idx = np.repeat(np.arange(len(batch)), list(map(len, keys)))
            keys = np.concatenate(keys)
            positions = np.concatenate(positions).astype(np.int32)
            order = np.lexsort((keys, row_idx))
            keys, positions = keys[order], positions[order]
            is_start = np.diff(positions, prepend=0) >= min_gap
            is_start[run_starts(keys)] = is_start[run_starts(row_idx)] = True
            offsets = np.append(np.flatnonzero(is_start), len(is_start))
            repeats = pa.ListArray.from_arrays(
                offsets - np.arange(len(offsets)), positions[~is_start]
            )
            doc_keys = [batch[name].take(row_idx[is_start]) for name in DOC_KEY]
            yield [*doc_keys, keys[is_start], positions[is_start], repeats]

    schema = "doc long, version long, key long, word int, echoes array<int>"
    return map_batches(docs, find_occurrences, schema)


def _occurrence_positions() -> Column:
    return array_prepend("echoes", F.col("word"))


def _extract_anchors(
    docs: DataFrame, shingle_words: int, window_words: int
) -> DataFrame:
    def find_anchors(text: str) -> tuple[np.ndarray, ...]:
        return winnow(word_hashes(text), shingle_words, window_words)

    return _places(docs.select(*DOC_KEY, "text"), find_anchors, window_words)


def _windows(docs: DataFrame, shingle_words: int, window_words: int) -> DataFrame:
    """Return the hashes (``keys``) and start positions (``words``) of candidate duplicate windows.

    Each of a document's ``plain`` anchors gets a row with the windows in which it is the minimum.
    The document's remaining windows share one row with a null ``anchor``.
    """
    span = window_words - shingle_words + 1

    def find_candidates(
        text: str, plain_positions: list[int], other_positions: list[int]
    ) -> tuple[np.ndarray, ...]:
        words = word_hashes(text)
        shingles = window_hashes(words, shingle_words)
        argmin = _sliding_argmin(shingles, span)
        is_plain, is_recurring = np.zeros((2, len(shingles)), bool)
        is_plain[plain_positions] = is_recurring[plain_positions + other_positions] = (
            True
        )
        is_candidate = is_recurring[argmin]
        doc_anchors = np.sort(shingles[argmin[run_starts(argmin)]])
        # A tandem repeat's anchor may count as one occurrence yet be a repeated window's minimum.
        if len(repeated := doc_anchors[1:][doc_anchors[1:] == doc_anchors[:-1]]):
            has_recurring = sliding_window_view(is_recurring, span).any(axis=1)
            is_candidate |= has_recurring & np.isin(shingles[argmin], repeated)
        keys = window_hashes(words, window_words)[is_candidate]
        argmin = argmin[is_candidate]
        return (
            keys,
            np.flatnonzero(is_candidate),
            shingles[argmin],
            np.where(is_plain[argmin], argmin, -1),
        )

    def collect_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            candidates = list(
                zip(*starmap(find_candidates, rows_in(batch.drop_columns(DOC_KEY))))
            )
            row_idx = np.repeat(np.arange(len(batch)), list(map(len, candidates[0])))
            columns = [row_idx, *map(np.concatenate, candidates)]
            order = np.argsort(columns[-1] < 0, kind="stable")
            row_idx, keys, positions, anchors, anchor_pos = (
                column[order] for column in columns
            )
            starts = np.union1d(run_starts(row_idx), run_starts(anchor_pos))
            offsets = np.append(starts, len(row_idx))
            yield [
                *(batch[name].take(row_idx[starts]) for name in DOC_KEY),
                pa.array(anchors[starts].view(np.int64), mask=anchor_pos[starts] < 0),
                pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
                pa.ListArray.from_arrays(offsets, positions.astype(np.int32)),
            ]

    schema = "doc long, version long, anchor long, keys array<long>, words array<int>"
    return map_batches(
        docs.select(*DOC_KEY, "text", "plain", "others"), collect_windows, schema
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``anchor`` so that no anchor spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        if split_idx := run_starts(rows["anchor"].to_numpy())[-1]:
            yield rows.slice(0, split_idx)
        pending = [rows.slice(split_idx)]
    yield from pending


def _matches_by_anchor(windows: DataFrame) -> DataFrame:
    """Match the windows of plain anchors. Equal windows have the same anchor at the same offset."""

    def match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in _rebatch_by_anchor(batches):
            counts = rows["keys"].value_lengths().to_numpy()
            row_idx = np.repeat(np.arange(len(rows)), counts)
            positions = concat_ranges(rows["word"].to_numpy(), counts)
            # Dictionary encoding numbers the keys in order of first appearance.
            key_ids = rows["keys"].flatten().dictionary_encode().indices.to_numpy()
            first_idx = run_starts(np.maximum.accumulate(key_ids))[key_ids]
            # Duplicate rows of the same document must not count as copies of each other.
            location = [
                *(rows[name].to_numpy()[row_idx] for name in DOC_KEY),
                positions,
            ]
            duplicates = np.flatnonzero(
                np.any([col != col[first_idx] for col in location], axis=0)
            )
            starts = run_starts(
                row_idx[duplicates] * len(rows) + row_idx[first_idx[duplicates]]
            )
            copy_idx, source_idx = duplicates[starts], first_idx[duplicates[starts]]
            yield [
                *(rows[name].take(row_idx[copy_idx]) for name in DOC_KEY),
                positions[copy_idx],
                np.maximum.reduceat(positions[duplicates], starts),
                *(rows[name].take(row_idx[source_idx]) for name in DOC_KEY),
                positions[source_idx] - positions[copy_idx],
            ]

    occurrences = windows.select(
        "anchor", *DOC_KEY, F.col("words")[0].alias("word"), "keys"
    )
    partitioned = occurrences.repartition("anchor").sortWithinPartitions(
        "anchor", *DOC_KEY, "word"
    )
    return map_batches(partitioned, match_windows, _MATCH_SCHEMA)


def _matches_by_window(
    doc_windows: DataFrame, window_words: int, save: Materializer
) -> DataFrame:
    """Match each window with its first occurrence, given one row of windows per document."""

    def to_arrays(keys: list[int], positions: list[int]) -> tuple[np.ndarray, ...]:
        return np.array(keys, np.int64), np.array(positions, np.int32)

    windows = save(
        _places(doc_windows.select(*DOC_KEY, "keys", "words"), to_arrays, window_words)
    )
    occurrence = struct(*DOC_KEY, "word", "echoes")
    key_stats = windows.groupBy("key").agg(
        F.min(occurrence).alias("source"), F.count("*").alias("count")
    )
    first_occurrences = save(key_stats.where(F.col("count") > 1).drop("count"))
    duplicates = windows.join(first_occurrences, "key").where(
        occurrence != F.col("source")
    )
    repeats = duplicates.select(
        *DOC_KEY, "source", posexplode(_occurrence_positions()).alias("turn", "word")
    )
    # Match tandem repeats by repetition index, wrapping around if the source has fewer repetitions.
    repeat_idx = F.col("turn") % (size("source.echoes") + 1)
    source_word = coalesce(get("source.echoes", repeat_idx - 1), "source.word")
    return repeats.select(
        *DOC_KEY,
        "word",
        F.col("word").alias("last"),
        *(F.col("source")[name].alias(f"source_{name}") for name in DOC_KEY),
        (source_word - F.col("word")).alias("shift"),
    )


def _merge_adjacent_matches(matches: DataFrame, window_words: int) -> DataFrame:
    """Merge windows that are contiguous in both the document and its source into span pairs."""
    diagonal_key = [*DOC_KEY, "source_doc", "source_version", "shift"]
    window_spec = Window.partitionBy(*diagonal_key).orderBy("word")
    with_gaps = matches.withColumn(
        "gap", F.col("word") - lag("last").over(window_spec) > window_words
    )
    with_run_ids = with_gaps.withColumn("run", count_if("gap").over(window_spec))
    spans = with_run_ids.groupBy(*diagonal_key, "run").agg(
        F.min("word").alias("first_word"),
        (F.max("last") + window_words).alias("end_word"),
    )
    source_bounds = {
        f"source_{name}": F.col(name) + F.col("shift")
        for name in ("first_word", "end_word")
    }
    return spans.withColumns(source_bounds).select(
        *_SPAN_COLUMNS, *_SOURCE_SPAN_COLUMNS
    )


def _group_by_document(spans: DataFrame) -> DataFrame:
    passages = collect_set(struct("first_word", "end_word", "copied")).alias("passages")
    return spans.groupBy(*DOC_KEY).agg(passages)
