"""Test decontamination against brute-force edit distance, using synthetic items and edits."""

from random import Random

import pytest
from pyspark import Broadcast

from spendwatch.llm import decontamination, qgrams
from spendwatch.llm.decontamination import drop_contaminated, find_leaks
from spendwatch.llm.qgrams import MatchRule, WindowIndex
from spendwatch.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_text,
    read_records,
)


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != pattern_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b", "ab"]) + text[pos + 1 :]
    return text


def make_items_df(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("limit", [64, 1 << 18])
@pytest.mark.parametrize(
    "rule", [MatchRule(30, 0.15, 4, 10), MatchRule(20, 0.0, 8, 12)]
)
def test_search_finds_exactly_the_matches_within_edit_budget(monkeypatch, rule, limit):
    monkeypatch.setattr(qgrams, "_CHARS_AT_ONCE", limit)
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", limit)
    rng = Random(5)

    def generate_letters(max_length):
        return "".join(rng.choices("abc", k=rng.randint(0, max_length)))

    items = [generate_letters(50) + "abcabcab" for _ in range(6)]
    texts = [
        generate_letters(rng.choice([0, 250]))
        + apply_random_edits(rng, item, num_edits)
        + generate_letters(rng.choice([0, 9]))
        for item in items
        for num_edits in range(8)
    ]
    match_count = 0
    for text, leaks in zip(
        texts, WindowIndex(list(enumerate(items)), rule).search(texts)
    ):
        for item_index, item in enumerate(items):
            distances = [
                (min_substring_edit_distance(item[w], text), len(item[w]))
                for w in rule.windows(len(item))
            ]
            expected = [
                distance
                for distance, length in distances
                if distance <= rule.budget(length)
            ]
            actual = [
                distance for item_id, _, _, distance in leaks if item_id == item_index
            ]
            assert min(actual, default=None) == min(expected, default=None)
            match_count += bool(actual)
    assert len(items) <= match_count < len(texts) * len(items) / 2


@pytest.mark.parametrize("length", [55, 75, 130])
def test_search_finds_excerpt_at_every_offset(length):
    rng = Random(31)
    item = generate_text(rng, 60).replace(" ", "-")[:300]
    excerpts = [item[start : start + length] for start in range(len(item) - length + 1)]
    index = WindowIndex(
        [(0, generate_text(rng, 20)), (1, item), (2, generate_text(rng, 20))],
        MatchRule(),
    )
    assert index.search(excerpts) == [[(1, 0, length, 0)]] * len(excerpts)
    edited_texts = [
        f"{generate_text(rng, 9)} {apply_random_edits(rng, text, 2)} the end"
        for text in excerpts
    ]
    assert [[leak[0] for leak in leaks] for leaks in index.search(edited_texts)] == [
        [1]
    ] * len(edited_texts)


def test_long_window_tolerates_max_contiguous_edits_at_every_offset():
    item = generate_text(Random(32), 60).replace(" ", "-")[:300]
    texts = [item[i : i + 46] + "#" * 8 + item[i + 54 : i + 100] for i in range(201)]
    assert WindowIndex([(0, item)], MatchRule()).search(texts) == [
        [(0, 0, 100, 8)]
    ] * len(texts)


def test_match_offsets_refer_to_original_text():
    item = generate_text(Random(6), 50)
    reformatted = item.upper().replace(" ", " \n\t")
    text = f"İ\U0001f600   {reformatted}!"
    assert WindowIndex([(7, item)], MatchRule()).search([text]) == [
        [(7, 5, 5 + len(reformatted), 0)]
    ]


def test_matches_do_not_cross_document_boundaries():
    item = generate_text(Random(7), 30)[:100]
    assert WindowIndex([(0, item)], MatchRule()).search([item[:50], item[50:]]) == [
        [],
        [],
    ]


def test_rejects_rule_if_qgram_filter_could_miss_matches():
    with pytest.raises(ValueError, match="smaller q"):
        MatchRule(error_rate=0.2)


def test_leaks_are_independent_of_benchmark_block_size(spark):
    rng = Random(8)
    items = [generate_text(rng, 30) for _ in range(3)]
    benchmark = make_items_df(spark, [*items, None, "", "la la"], [0, 1, None, 3, 4, 5])
    docs = make_documents_df(
        spark,
        [" ".join(items), f"{generate_text(rng, 9)} {items[1]}", *EDGE_CASE_TEXTS],
    )
    leaks = column(find_leaks(docs, benchmark), "leaks")
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks[:2]] == [
        [None, 0, 1],
        [1],
    ]
    assert column(find_leaks(docs, benchmark, block_chars=250), "leaks") == leaks
    assert column(drop_contaminated(docs, benchmark), "text") == EDGE_CASE_TEXTS
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_only_one_block_is_broadcast_at_a_time(spark, monkeypatch):
    original_share = decontamination.share
    original_destroy = Broadcast.destroy
    events = []
    monkeypatch.setattr(
        decontamination,
        "share",
        lambda *args: events.append("+") or original_share(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: events.append("-") or original_destroy(broadcast),
    )
    items = [generate_text(Random(seed), 30) for seed in range(3)]
    leaks_df = find_leaks(
        make_documents_df(spark, items), make_items_df(spark, items), block_chars=250
    )
    assert column(leaks_df.select("doc_id", "leaks.item_id"), "item_id") == [
        [0],
        [1],
        [2],
    ]
    assert "".join(events) == "+-+-+"


def test_job_flags_documents_containing_benchmark_items(spark, small_data):
    items = [row["text"] for row in read_records(small_data, "benchmark")]
    docs = read_records(small_data, "documents")
    exact_match_ids = {
        row["doc_id"] for row in docs if any(item in row["text"] for item in items)
    }
    flagged_ids = set(
        column(benchmark_leaks(spark, small_data).where("contaminated"), "doc_id")
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= len(docs) // 100
    )
