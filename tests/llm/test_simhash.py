"""Test SimHash grouping, the Gray-order index and connected components against brute force."""

import re
from random import Random

import numpy as np
import pytest
import xxhash

from spendwatch.llm.components import connected_components
from spendwatch.llm.gray_index import GrayIndex, gray_rank
from spendwatch.llm.queries import near_duplicate_documents
from spendwatch.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from spendwatch.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    find_connected_components,
    generate_text,
    collect_sorted_records,
    read_records,
    split_words,
)


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(fingerprints, max_distance=3):
    return find_connected_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "A b", "a b c d", "ab " * 70_000],
    ids=lambda t: len(t or ""),
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint((text or "").encode()) % 2**64 == plain_fingerprint(text)


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_index_finds_same_group_pairs_within_hamming_distance_once(distance):
    rng = np.random.default_rng(22)
    fingerprints = rng.choice(rng.integers(0, 2**64, 20, np.uint64), 900)
    for _ in range(3):
        fingerprints ^= rng.integers(0, 2, 900, np.uint64) << rng.integers(
            0, 64, 900, np.uint64
        )
    groups = rng.geometric(0.5, 900)
    match_mask = (
        np.bitwise_count(fingerprints ^ fingerprints[:, None]) <= distance
    ) & (groups == groups[:, None])
    batches = GrayIndex(fingerprints, groups).close_pairs(distance)
    actual_pairs = sorted(sorted(pair) for batch in batches for pair in zip(*batch))
    assert actual_pairs == np.argwhere(np.triu(match_mask, 1)).tolist() != []


@pytest.mark.parametrize("shard_size", [1 << 14, 40])
def test_groups_match_brute_force_regardless_of_shard_size(spark, shard_size):
    rng = Random(23)
    base_text = generate_text(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{base_text} {generate_text(rng, rng.randrange(16))}" for _ in range(200)),
    ]
    expected = reference_simhash_groups(dict(enumerate(map(plain_fingerprint, texts))))
    groups = near_duplicate_groups(
        make_documents_df(spark, texts), shard_size=shard_size
    )
    assert dict(enumerate(column(groups, "component_id"))) == expected
    assert 15 < len(set(expected.values())) < 150


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(Random(24), 50)
    text_b = generate_text(Random(25), 50)
    docs = make_documents_df(
        spark,
        [text_a, text_a.upper(), text_a, text_b, text_b, None, ""],
        [7, 3, None, 5, 5, 9, 8],
    )
    assert column(drop_near_duplicates(docs), "doc_id") == [3, 5, 8]


def test_job_matches_brute_force(spark, tiny_data):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_records(tiny_data, "documents")
    }
    component_ids = reference_simhash_groups(fingerprints)
    assert [
        tuple(row.values())
        for row in collect_sorted_records(near_duplicate_documents(spark, tiny_data))
    ] == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = Random(26)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(60, 80)), (85, 85)]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(45)]
    undirected_edges = set(map(frozenset, edges))
    expected = find_connected_components(
        range(160), lambda a, b: frozenset((a, b)) in undirected_edges
    )
    edges_df = materialize(spark.createDataFrame(edges, "a long, b long").coalesce(1))
    actual = connected_components(edges_df, materialize).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
