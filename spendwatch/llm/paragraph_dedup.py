"""Corpus-wide deduplication of long substrings using MinHash LSH on paragraphs.

Paragraphs that collide in a band are compared exactly, similar ones are clustered by connected
components, and each cluster keeps its first paragraph.

Aggregates are materialized before being joined back to their rows, because Spark only splits a
skewed join when both sides come directly from a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    make_valid_utf8,
    nullif,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spendwatch.llm.arrays import run_starts, slices_by_weight
from spendwatch.llm.components import connected_components, with_root
from spendwatch.llm.frames import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    Materializer,
    attach_doc_results,
    doc_key_columns,
    map_batches,
    rows_in,
    sanitized_text,
    with_row_results,
)
from spendwatch.llm.passages import find_repeated_passages
from spendwatch.llm.shingles import MinHashSimilarity, word_hashes, word_spans
from spendwatch.llm.strings import merge_spans
from spendwatch.sources.folders import materialize, scratch_tables

_ROW_BATCH_SIZE = 2048
_WORD_BATCH_SIZE = 1 << 15

_PARAGRAPH_KEY = [*DOC_KEY, "start", "end"]


def dedup_paragraphs(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    *,
    min_words: int = 50,
    block_size: int = 256,
) -> DataFrame:
    """Remove near-duplicate paragraphs from ``text``, keeping the first in each cluster.

    A paragraph has at least ``min_words`` words. It is either a line or a word sequence that occurs
    more than once in the corpus, regardless of line breaks. Case and whitespace are ignored. A
    tandem repeat (a shorter phrase repeated back to back) is not a duplicate of itself: its first
    occurrence is kept in full, and later occurrences are removed in full.

    Adds a ``repeats`` column with ``(start, end, source_id, removed)`` for each of the document's
    clustered paragraphs. Offsets are in code points of the original text, and spans may overlap.
    ``source_id`` identifies the document containing the cluster's first paragraph.

    Null and empty texts are unchanged. Documents with a null id sort last. Different texts sharing
    an id are ordered by hash, and rows with the same id and text count as one document and get the
    same result. A task compares at most about twice ``block_size`` paragraphs at a time.
    """
    if min_words < similarity.shingle_words or block_size < 1:
        raise ValueError("a paragraph must hold a shingle, and a block a paragraph")
    keyed_docs = docs.select(*doc_key_columns(docs), sanitized_text().alias("text"))
    with scratch_tables(docs.sparkSession) as save:
        with scratch_tables(docs.sparkSession) as save_temp:
            passages = save(find_repeated_passages(keyed_docs, min_words, save_temp))
        paragraphs = save(
            _extract_paragraphs(
                keyed_docs.join(passages, DOC_KEY, "left"), similarity, min_words
            )
        )
        clusters = _cluster_paragraphs(paragraphs, similarity, block_size, save)
        repeats = materialize(_collect_duplicate_spans(paragraphs, clusters, save))
    text = make_valid_utf8("text")
    annotated = attach_doc_results(docs, repeats).withColumn(
        "repeats", coalesce("repeats", array())
    )
    return with_row_results(
        annotated, _remove_spans, "text string", text, col("repeats")
    )


def _remove_spans(text: str | None, repeats: list[dict]) -> tuple[str | None]:
    removed_spans = merge_spans(
        (span["start"], span["end"]) for span in repeats if span["removed"]
    )
    if not removed_spans:
        return (text,)
    boundaries = [0, *chain.from_iterable(removed_spans), len(text)]
    return ("".join(text[start:end] for start, end in batched(boundaries, 2)),)


def _extract_paragraphs(
    docs: DataFrame, similarity: MinHashSimilarity, min_words: int
) -> DataFrame:
    """Return the location, text, LSH band keys and ``content`` hash of each paragraph."""

    def split_doc(
        doc: int, version: int, text: str, passages: list[dict] | None
    ) -> Iterator[tuple]:
        words = word_hashes(text)
        if len(words) < min_words:
            return
        starts, ends, lines = word_spans(text)
        spans = {*pairwise([*run_starts(lines).tolist(), len(words)])}
        passage_spans = {tuple(passage.values()) for passage in passages or ()}
        spans.update((first, end) for first, end, _ in passage_spans)
        for first, end in sorted(spans):
            if end - first >= min_words:
                hashes = words[first:end]
                start = int(starts[first])
                stop = int(ends[end - 1])
                copied = (first, end, True) in passage_spans
                digest = xxhash.xxh3_128_digest(hashes)
                yield doc, version, start, stop, copied, digest, hashes, text[
                    start:stop
                ]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        paragraphs = (
            para
            for batch in batches
            for row in rows_in(batch)
            for para in split_doc(*row)
        )
        for chunk in batched(paragraphs, _ROW_BATCH_SIZE):
            *columns, words, texts = zip(*chunk)
            slices = slices_by_weight(np.array(list(map(len, words))), _WORD_BATCH_SIZE)
            keys = np.concatenate(
                [similarity.band_keys(*words[part]) for part in slices]
            )
            offsets = np.arange(len(keys) + 1) * keys.shape[1]
            yield [*columns, pa.ListArray.from_arrays(offsets, keys.ravel()), texts]

    key_schema = "doc long, version long, start int, end int"
    schema = (
        f"{key_schema}, copied boolean, content binary, keys array<long>, text string"
    )
    return map_batches(docs.select(*DOC_KEY, "text", "passages"), split_batches, schema)


def _cluster_paragraphs(
    paragraphs: DataFrame,
    similarity: MinHashSimilarity,
    block_size: int,
    save: Materializer,
) -> DataFrame:
    """Return the connected components of distinct paragraphs that share a bucket and are similar.

    Oversized LSH buckets are split into blocks of about ``block_size``. Comparing within each block
    first connects most of a large group of near-duplicates. Blocks are then compared pairwise,
    skipping pairs that contain only the bucket's largest component, which is already connected.
    """
    distinct = paragraphs.select("content", "keys").dropDuplicates(["content"])
    bucketed = save(distinct.select("content", explode("keys").alias("key")))
    shared_keys = (
        bucketed.groupBy("key")
        .agg(count("*").alias("members"))
        .where(col("members") > 1)
    )
    candidates = save(bucketed.join(save(shared_keys), "key"))
    block = _block_id(col("members"), block_size)
    edges = save(
        _verify(candidates.withColumn("meeting", array(block)), paragraphs, similarity)
    )
    components = connected_components(edges, save)

    oversized = candidates.where(col("members") > block_size)
    if oversized.isEmpty():
        return components
    block_pairs = _replicate_to_block_pairs(
        save(with_root(oversized, "content", components)), block_size, save
    )
    return connected_components(
        components.union(_verify(block_pairs, paragraphs, similarity)), save
    )


def _block_id(member_count: Column, block_size: int) -> Column:
    return pmod(xxhash64("key", "content"), ceil(member_count / block_size))


def _replicate_to_block_pairs(
    oversized: DataFrame, block_size: int, save: Materializer
) -> DataFrame:
    """Replicate each member of an oversized bucket to every block pair it is compared in."""
    component_sizes = oversized.groupBy("key", "root").count()
    largest = component_sizes.groupBy("key").agg(
        F.max(struct("count", "root")).alias("largest")
    )
    in_largest = col("root") == col("largest.root")
    other_count = col("members") - col("largest.count")
    other_blocks = ceil(other_count / block_size)
    largest_blocks = ceil(col("largest.count") / block_size)
    own_block = when(
        in_largest, other_blocks + _block_id(col("largest.count"), block_size)
    )
    pair_count = when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks)
    replicated = (
        oversized.join(save(largest), "key")
        .where(other_count > 0)
        .select(
            "key",
            "content",
            own_block.otherwise(_block_id(other_count, block_size)).alias("own"),
            explode(sequence(lit(0), pair_count - 1)).alias("other"),
        )
    )
    return replicated.withColumn("meeting", sort_array(array("own", "other")))


def _verify(
    candidates: DataFrame, paragraphs: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return edges between similar paragraphs, at most one per paragraph per comparison group."""

    def find_edges(rows: Iterator[tuple]) -> Iterator[tuple[bytes, bytes]]:
        for _, group in groupby(rows, itemgetter(0)):
            _, nodes, texts = zip(*group)
            roots = similarity.cluster(texts)
            yield from (
                (node, nodes[r]) for node, r in zip(nodes, roots) if node != nodes[r]
            )

    def build_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        edges = find_edges(chain.from_iterable(map(rows_in, batches)))
        return (list(zip(*chunk)) for chunk in batched(edges, _ROW_BATCH_SIZE))

    # Near-duplicates collide in most bands, so deduplicate the groups to compare each only once.
    members = sort_array(collect_list("content")).alias("present")
    groups = (
        candidates.groupBy("key", "meeting").agg(members).select("present").distinct()
    )
    memberships = groups.select(
        xxhash64("present").alias("group"), explode("present").alias("content")
    )
    with_text = memberships.join(
        paragraphs.select("content", "text").dropDuplicates(["content"]), "content"
    )
    partitioned = with_text.select("group", "content", "text").repartition("group")
    return map_batches(
        partitioned.sortWithinPartitions("group"),
        build_edge_batches,
        "node binary, root binary",
    )


def _collect_duplicate_spans(
    paragraphs: DataFrame, clusters: DataFrame, save: Materializer
) -> DataFrame:
    clustered = save(
        with_root(
            paragraphs.select(*_PARAGRAPH_KEY, "copied", "content"), "content", clusters
        )
    )
    location = struct(*_PARAGRAPH_KEY)
    bounds = clustered.groupBy("root").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    members = clustered.join(save(bounds.where(col("first") != col("last"))), "root")
    # A paragraph can be detected with different boundaries, and removing any variant would truncate
    # the first occurrence. Keep spans that overlap it, unless they are copies of earlier text.
    in_first_doc = struct(*DOC_KEY) == struct(
        *(col("first")[n].alias(n) for n in DOC_KEY)
    )
    is_retained = in_first_doc & (col("start") < col("first.end")) & ~col("copied")
    source_id = nullif(col("first.doc"), lit(NULL_ID_SENTINEL))
    span = struct(
        "start", "end", source_id.alias("source_id"), (~is_retained).alias("removed")
    )
    return members.groupBy(*DOC_KEY).agg(sort_array(collect_set(span)).alias("repeats"))
