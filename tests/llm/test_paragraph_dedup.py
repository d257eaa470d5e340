"""Test paragraph deduplication with injected duplicates and against all-pairs comparison."""

from random import Random

import numpy as np
import pytest

from spendwatch.llm.frames import doc_key_columns
from spendwatch.llm.paragraph_dedup import dedup_paragraphs
from spendwatch.llm.passages import find_repeated_passages, winnow
from spendwatch.llm.queries import documents_without_repeated_passages
from spendwatch.llm.shingles import MinHashSimilarity, word_hashes
from spendwatch.session import session_settings
from spendwatch.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    jaccard,
    find_connected_components,
    generate_text,
    collect_sorted_records,
    read_records,
    split_words,
)


def shingles(text, length=5):
    words = split_words(text.lower())
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def test_lsh_bands_meet_target_recall_at_threshold():
    similarity = MinHashSimilarity()
    rng = np.random.default_rng(18)
    trials = 3_000
    collisions = 0
    for _ in range(trials):
        # Two sets of 90 shingles with 80 in common have a Jaccard similarity of exactly 0.8.
        hashes = rng.integers(0, 2**64, 104, np.uint64)
        left_keys = similarity.band_keys(hashes[:94])
        right_keys = similarity.band_keys(hashes[10:])
        collisions += (left_keys == right_keys).any()
    assert collisions / trials >= 0.99


def test_winnowing_yields_common_fingerprint_for_shared_window():
    rng = Random(19)
    for _ in range(200):
        passage = generate_text(rng, 50)
        texts = [
            f"{generate_text(rng, rng.randrange(40))} {passage} {generate_text(rng, 9)}"
            for _ in "ab"
        ]
        left_keys, right_keys = (
            set(winnow(word_hashes(text), 25, 50)[0]) for text in texts
        )
        assert left_keys & right_keys


def test_removes_duplicate_passages_at_exact_boundaries(spark):
    rng = Random(20)
    passage = generate_text(rng, 50)
    short_passage = generate_text(rng, 49)
    long_line = generate_text(rng, 300)
    reformatted = passage.upper().replace(" ", "\n", 7)
    contexts = [
        (f"\U0001f600{generate_text(rng, 60)} ", f" {generate_text(rng, 60)}")
        for _ in range(6)
    ]
    bodies = [
        passage,
        passage,
        reformatted,
        short_passage,
        short_passage,
        f"{long_line} x {long_line}",
    ]
    texts = [prefix + body + suffix for (prefix, suffix), body in zip(contexts, bodies)]
    texts += [texts[0], *EDGE_CASE_TEXTS]
    rows = collect_sorted_records(dedup_paragraphs(make_documents_df(spark, texts)))
    expected_bodies = [passage, "", "", short_passage, short_passage, f"{long_line} x "]
    expected = [
        prefix + body + suffix
        for (prefix, suffix), body in zip(contexts, expected_bodies)
    ]
    assert [row["text"] for row in rows] == [*expected, "", *EDGE_CASE_TEXTS]
    start = len(contexts[1][0])
    assert rows[1]["repeats"] == [
        {"start": start, "end": start + len(passage), "source_id": 0, "removed": True}
    ]


def test_earlier_partial_match_does_not_mask_duplicate_passage(spark):
    rng, texts, expected = Random(30), [], []
    for offset in range(16):
        words = generate_words(rng, 55)
        fragment = " ".join(words[offset : offset + 40])
        passage = " ".join(words)
        for body, expected_body in [
            (fragment, fragment),
            (passage, passage),
            (passage, ""),
        ]:
            prefix = generate_text(rng, 60)
            suffix = generate_text(rng, 60)
            texts.append(f"{prefix} {body} {suffix}")
            expected.append(f"{prefix} {expected_body} {suffix}")
    assert [
        row["text"]
        for row in collect_sorted_records(
            dedup_paragraphs(make_documents_df(spark, texts))
        )
    ] == expected


def test_keeps_first_periodic_passage_intact_and_fully_removes_later_copies(spark):
    rng = Random(29)
    line = generate_text(rng, 31)
    phrase = generate_text(rng, 7)
    paragraph = generate_text(rng, 60)
    periodic_text = "\n".join([line] * 5)
    cases = [
        (periodic_text, periodic_text),
        (periodic_text, ""),
        (
            "\n".join(
                ["intro", " ".join(split_words(line)[10:]), *[line] * 9, "outro"]
            ),
            "intro\n\noutro",
        ),
        (f"{phrase} " * 40, f"{phrase} " * 40),
        (f"one {f'{phrase} ' * 9}two", "one  two"),
        ("na " * 50, "na " * 50),
        ("three " + "na\n" * 170 + "four", "three \nfour"),
        (" ".join([paragraph] * 3), f"{paragraph} "),
    ]
    texts, expected = map(list, zip(*cases))
    assert [
        row["text"]
        for row in collect_sorted_records(
            dedup_paragraphs(make_documents_df(spark, texts))
        )
    ] == expected


def test_matches_duplicates_without_materializing_one_row_per_window(spark):
    docs = make_documents_df(spark, [generate_text(Random(31), 1_000)] * 3)
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        passages = find_repeated_passages(
            docs.select(*doc_key_columns(docs), "text"), 50, materialize_spy
        )
        rows = collect_sorted_records(passages.withColumnRenamed("doc", "doc_id"))
    assert [row["passages"] for row in rows] == [
        [{"first_word": 0, "end_word": 1_000, "copied": copied}]
        for copied in (False, True, True)
    ]
    assert max(row_counts) < 500


def test_duplicate_input_row_does_not_match_itself(spark):
    text = generate_text(Random(33), 120)
    docs = make_documents_df(spark, [text, text])
    rows = collect_sorted_records(dedup_paragraphs(docs.union(docs)))
    assert [row["text"] for row in rows] == [text, text, "", ""]


def test_fully_removes_rare_duplicate_containing_frequent_passage(spark):
    rng = Random(32)
    frequent_passage = generate_text(rng, 60)
    rare_passage = (
        f"{generate_text(rng, 40)} {frequent_passage} {generate_text(rng, 40)}"
    )
    bodies = [rare_passage, *[frequent_passage] * 300, rare_passage]
    contexts = [
        (f"{generate_text(rng, 60)} a{i} ", f" z{i} {generate_text(rng, 60)}")
        for i in range(302)
    ]
    texts = [prefix + body + suffix for (prefix, suffix), body in zip(contexts, bodies)]
    expected = [texts[0], *(prefix + suffix for prefix, suffix in contexts[1:])]
    assert [
        row["text"]
        for row in collect_sorted_records(
            dedup_paragraphs(make_documents_df(spark, texts))
        )
    ] == expected


@pytest.mark.parametrize("block_size", [256, 2])
def test_clusters_match_all_pairs_comparison(spark, block_size):
    """Each line has exactly `min_words` words, so no partial line qualifies as a paragraph."""
    rng, texts = Random(21), []
    for _ in range(4):
        variants = [generate_words(rng, 100)]
        for _ in range(24):
            variant = list(rng.choice(variants))
            for word in generate_words(rng, rng.choice([0, 1, 2, 2, 3, 4])):
                variant[rng.randrange(100)] = word
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    component_ids = find_connected_components(
        range(len(texts)), lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    result_df = dedup_paragraphs(
        make_documents_df(spark, texts),
        MinHashSimilarity(recall=0.99999),
        min_words=100,
        block_size=block_size,
    )
    for row in collect_sorted_records(result_df):
        doc_id = row["doc_id"]
        component_id = component_ids[row["doc_id"]]
        assert row["text"] == (texts[doc_id] if doc_id == component_id else "")
        assert {repeat["source_id"] for repeat in row["repeats"]} <= {component_id}
    assert 8 < len(set(component_ids.values())) < 80


def test_job_deduplicates_long_passages_across_documents(spark, tiny_data):
    original_texts = {
        row["doc_id"]: row["text"] for row in read_records(tiny_data, "documents")
    }
    rows = collect_sorted_records(documents_without_repeated_passages(spark, tiny_data))
    seen = set()
    for row in rows:
        assert (row["text"] == original_texts[row["doc_id"]]) == (row["n_removed"] == 0)
        assert all(source_id <= row["doc_id"] for source_id in row["source_doc_ids"])
        assert seen.isdisjoint(passages := shingles(row["text"], 50))
        seen |= passages
    assert 0 < sum(row["n_removed"] > 0 for row in rows) < len(original_texts) / 4
