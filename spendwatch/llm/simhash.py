"""Near-duplicate document detection using SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)

from spendwatch.llm.arrays import star_edges, union_sets
from spendwatch.llm.components import connected_components, with_root
from spendwatch.llm.frames import (
    DOC_KEY,
    Materializer,
    doc_key_columns,
    join_on_doc_key,
    map_batches,
    sanitized_text,
    with_row_results,
)
from spendwatch.llm.gray_index import GrayIndex
from spendwatch.sources.folders import materialize, scratch_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 1 << 14

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. Words are delimited by
    ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words joined
    by spaces, or all the words if there are fewer.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``; no such pair is missed. ``component_id`` is the minimum ID in the connected
    component, or null if all its IDs are null. Null, empty and blank texts have fingerprint 0 and
    are matched like any other. Every input row, including duplicates, produces one output row. No
    index is built over more than ``shard_size`` fingerprints.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, shard_size)
    return grouped.select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row per `near_duplicate_groups` group: the one with the minimum ID."""
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, SHARD_SIZE)
    is_canonical = (col("doc") == col("keeper.doc")) & (
        col("version") == col("keeper.version")
    )
    key_counts = grouped.groupBy(*DOC_KEY, is_canonical.alias("stays")).count()
    duplicate_keys = materialize(key_counts.where(~col("stays") | (col("count") > 1)))
    repeated_canonical_df = join_on_doc_key(
        docs, materialize(duplicate_keys.where("stays")), "left_semi"
    )
    unique_canonical_df = join_on_doc_key(docs, duplicate_keys, "left_anti")
    return unique_canonical_df.union(
        repeated_canonical_df.dropDuplicates(["doc_id", "text"])
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's first document as ``keeper``."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "need at least one word per shingle, and a distance from 0 to 63"
        )
    hashed = with_row_results(
        docs.select("doc_id", *doc_key_columns(docs), "text"),
        lambda text: (fingerprint(text, shingle_words),),
        "fingerprint long",
        sanitized_text().cast("binary"),
    )
    fingerprints_df = materialize(hashed.drop("text"))
    with scratch_tables(docs.sparkSession) as save:
        first_doc = F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        distinct_df = save(fingerprints_df.groupBy("fingerprint").agg(first_doc))
        shards = _shard_fingerprints(
            distinct_df.select("fingerprint"), max_distance, shard_size, save
        )
        components = connected_components(
            _near_duplicate_edges(shards, max_distance), save
        )
        members_df = with_root(distinct_df, "fingerprint", components)
        canonical_df = save(
            members_df.groupBy("root").agg(F.min("first").alias("keeper"))
        )
        groups = materialize(
            members_df.join(canonical_df, "root").select("fingerprint", "keeper")
        )
    return fingerprints_df.join(groups, "fingerprint")


def _shard_fingerprints(
    distinct_df: DataFrame, max_distance: int, shard_size: int, save: Materializer
) -> DataFrame:
    """Assign fingerprints to bounded-size shards so that every near-duplicate pair shares a shard.

    By the pigeonhole principle, such a pair agrees on at least one of ``max_distance + 1`` disjoint
    bit sets. A shard contains the fingerprints that agree on one set. The sets are just large
    enough to make the average shard a fraction of ``shard_size``; the index does the actual search.
    Oversized shards are split again on all their remaining bits. This always terminates because the
    fingerprints are distinct.
    """
    shards, masks = [], [0]
    width = max((8 * distinct_df.count() // shard_size).bit_length(), 2)
    pending = distinct_df.withColumn("fixed", _signed_long_literal(0))
    while masks:
        extended_masks = [
            array(
                *map(_signed_long_literal, _extend_mask(mask, max_distance + 1, width))
            )
            for mask in masks
        ]
        mask_map = map_from_arrays(
            array(*map(_signed_long_literal, masks)), array(*extended_masks)
        )
        sharded = pending.select(
            "fingerprint", explode(mask_map[col("fixed")]).alias("fixed")
        )
        shard_key = xxhash64("fixed", col("fingerprint").bitwiseAND(col("fixed")))
        sharded = sharded.withColumn("shard", shard_key)
        can_split = 64 - bit_count("fixed") > max_distance
        sizes = sharded.groupBy("shard", "fixed").count()
        oversized = save(sizes.where((col("count") > shard_size) & can_split))
        shards.append(
            sharded.join(oversized, "shard", "left_anti").select("shard", "fingerprint")
        )
        if masks := [
            row.fixed % 2**64 for row in oversized.select("fixed").distinct().collect()
        ]:
            pending, width = save(sharded.join(oversized, "shard", "left_semi")), 64
    return reduce(DataFrame.union, shards)


def _extend_mask(mask: int, n_parts: int, width: int) -> list[int]:
    """Return ``n_parts`` masks, each adding a disjoint set of up to ``width`` bits to ``mask``."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(unset_bits[part::n_parts][:width]) for part in range(n_parts)]


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> 63 << 64)).cast("long")


def _near_duplicate_edges(shards: DataFrame, max_distance: int) -> DataFrame:
    """Return at most one edge per input row, preserving the near-duplicate graph's components."""

    def build_edges(rows: np.ndarray) -> list[np.ndarray]:
        shard_ids, fingerprints = rows
        roots = np.arange(len(fingerprints))
        for pairs in GrayIndex(fingerprints.view(np.uint64), shard_ids).close_pairs(
            max_distance
        ):
            union_sets(roots, *pairs)
        return star_edges(fingerprints, roots)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            last_shard_start = np.searchsorted(buffer[0], buffer[0, -1])
            yield build_edges(buffer[:, :last_shard_start])
            buffer = buffer[:, last_shard_start:]
        yield build_edges(buffer)

    partitioned = shards.repartition("shard").sortWithinPartitions("shard")
    return map_batches(partitioned, search_partition, "member long, root long")
