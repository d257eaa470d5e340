"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from random import Random

import pytest

from spendwatch.llm import line_dedup
from spendwatch.llm.line_dedup import dedup_lines, drop_repeated_lines
from spendwatch.llm.queries import documents_without_repeated_lines
from spendwatch.llm.queries_sql import TEXTS_WITHOUT_REPEATED_LINES
from tests.compare import assert_matches_sql, collect_column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    jaccard,
    collect_sorted_records,
    split_words,
)


def reference_dedup_lines(texts, threshold):
    seen_word_sets = []
    for text in texts:
        lines, removed_indices = (text or "").split("\n"), []
        for i, line in enumerate(lines):
            if word_set := set(split_words(line)):
                if any(jaccard(word_set, seen) >= threshold for seen in seen_word_sets):
                    removed_indices.append(i)
                seen_word_sets.append(word_set)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield text and deduped_text, removed_indices


def generate_line_variants(rng):
    """Yield line variants of varying length, with similarities above and below each threshold."""
    vocabulary = generate_words(rng, 400)
    for size in (1, 2, 4, 5, 9, 10, 20, 55, 88, 95, 200):
        base_words = rng.sample(vocabulary[: 2 * size], size)
        for _ in range(40):
            sampled_words = rng.sample(base_words, size - rng.randint(0, size // 3))
            yield " ".join(
                sampled_words + rng.choices(vocabulary, k=rng.randint(0, 1 + size // 4))
            )


@pytest.mark.parametrize("threshold, widening", [(0.8, 4), (0.55, 64), (1.0, 64)])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, threshold, widening):
    monkeypatch.setattr(line_dedup, "_WIDENING", widening)
    rng = Random(14)
    lines = list(generate_line_variants(rng))
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)),
    ]
    rows = collect_sorted_records(
        dedup_lines(make_documents_df(spark, texts), threshold=threshold)
    )
    assert [(row["text"], row["removed_lines"]) for row in rows] == list(
        reference_dedup_lines(texts, threshold)
    )


def test_handles_chained_matches_threshold_boundaries_and_emptied_documents(spark):
    texts = [
        "a b c d",
        "a b c d e\n\nb c d e\na b c",
        "d c b a\n",
        " ",
        None,
        "a b c d\nnew",
    ]
    ids = [1, 2, 3, 4, 5, None]
    assert [
        tuple(row.values())
        for row in collect_sorted_records(
            drop_repeated_lines(make_documents_df(spark, texts, ids))
        )
    ] == [
        (1, "a b c d"),
        (2, "\na b c"),
        (4, " "),
        (5, None),
        (None, "new"),
    ]


def test_line_words_are_stored_and_shuffled_as_single_string(spark, monkeypatch):
    original_verified = line_dedup._verified
    stored_words = []

    def verified_spy(postings, line_words, *args):
        stored_words.extend(collect_column(line_words, "words"))
        return original_verified(postings, line_words, *args)

    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    texts = [" a  b\tc d a\r", "\t \na b c d é"]
    rows = collect_sorted_records(dedup_lines(make_documents_df(spark, texts)))
    assert [row["removed_lines"] for row in rows] == [[], [1]]
    assert sorted(stored_words) == ["a b c d", "a b c d é"]
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_job_matches_sql(spark, tiny_data):
    result_df = documents_without_repeated_lines(spark, tiny_data).drop("removed_lines")
    assert assert_matches_sql(result_df, TEXTS_WITHOUT_REPEATED_LINES, tiny_data) > 0
