"""Benchmark decontamination: detect exact and fuzzy benchmark matches in training documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from spendwatch.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    join_on_doc_key,
    map_batches,
    columns_except,
    rows_in,
    share,
    sanitized_text,
    with_batch_results,
)
from spendwatch.llm.qgrams import MatchRule, WindowIndex
from spendwatch.sources.folders import materialize, scratch_tables

BLOCK_CHARS = 2_000_000

_BLOCKS_PER_TASK = 16
_LEAKS_SCHEMA = "leaks array<struct<item_id long, start int, end int, edits int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column with the ``(item_id, start, end, edits)`` of each matching span.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores case and repeated
    whitespace, and finds every match within the rule's edit budget. Offsets are code points in the
    original text, and ``edits`` is the minimum edit distance over the span's windows. Leaks are
    sorted by item id and start offset.

    Executors split the benchmark into blocks of ``block_chars`` characters and index them. Blocks
    are broadcast one at a time and matched against the full text of every document. Documents are
    not shuffled if there is only one block. Null and empty texts never match, on either side. Ids
    may be null, and duplicate rows get the same result.
    """
    with scratch_tables(docs.sparkSession) as save:
        blocks = save(_assign_blocks(benchmark, block_chars))
        block_ids = [
            row["block"] for row in blocks.select("block").distinct().collect()
        ]
        leak_dfs = []
        for block_id in block_ids[1:]:
            index = _broadcast_index(blocks.where(col("block") == block_id), rule)
            try:
                results = _search(docs.select(*doc_key_columns(docs), "text"), index)
                leak_dfs.append(
                    save(results.select(*DOC_KEY, explode("leaks").alias("leak")))
                )
            finally:
                index.destroy()
        first_block = blocks.where(col("block").isin(block_ids[:1]))
        joined = scanned = _search(docs, _broadcast_index(first_block, rule))
        leaks = scanned["leaks"]
        if leak_dfs:
            by_document = reduce(DataFrame.union, leak_dfs).groupBy(*DOC_KEY)
            other_block_leaks = materialize(
                by_document.agg(collect_set("leak").alias("leaks"))
            )
            leaks = array_union(leaks, coalesce(other_block_leaks["leaks"], array()))
            joined = join_on_doc_key(scanned, other_block_leaks, "left")
    return joined.select(
        *columns_except(scanned, ["leaks"]), sort_array(leaks).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows in which `find_leaks` finds a match, leaving the other rows unchanged."""
    scanned = find_leaks(
        docs.select(struct("*").alias("row"), "doc_id", "text"), benchmark, rule
    )
    return scanned.where(size("leaks") == 0).select("row.*")


def _assign_blocks(benchmark: DataFrame, block_chars: int) -> DataFrame:
    """Assign each item a ``block`` id. Only single-item blocks can exceed ``block_chars``."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    )
    total_chars = items.agg(F.sum(length("text"))).first()[0] or 0
    # Use few partitions: each leaves one partial block, and each block costs a full corpus scan.
    repartitioned = items.repartition(
        total_chars // (block_chars * _BLOCKS_PER_TASK) + 1
    )

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        block_id, block_size = None, 0
        for batch in batches:
            block_ids = []
            for _, text, row_id in rows_in(batch):
                if block_id is None or block_size + len(text) > block_chars:
                    block_id, block_size = row_id, 0
                block_ids.append(block_id)
                block_size += len(text)
            yield [block_ids, batch["item_id"], batch["text"]]

    with_row_ids = repartitioned.withColumn("row", monotonically_increasing_id())
    return map_batches(
        with_row_ids, assign_block_ids, "block long, item_id long, text string"
    )


def _broadcast_index(block: DataFrame, rule: MatchRule) -> Broadcast[WindowIndex]:
    """Build one block's index on an executor, then collect and broadcast it from the driver."""

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        items = [item for batch in batches for item in rows_in(batch)]
        yield [[cloudpickle.dumps(WindowIndex(items, rule))]]

    items = block.select("item_id", "text").coalesce(1)
    rows = map_batches(items, build_index, "pickled binary").collect()
    return share(
        block, cloudpickle.loads(rows[0]["pickled"]) if rows else WindowIndex([], rule)
    )


def _search(docs: DataFrame, index: Broadcast[WindowIndex]) -> DataFrame:
    return with_batch_results(
        docs,
        lambda texts: [index.value.search(texts.to_pylist())],
        _LEAKS_SCHEMA,
        sanitized_text(),
    )
