"""Aggregate events into per-user panes (one slide interval each) and merge panes into windows.

Events are pre-aggregated per input task, so each task emits at most one row per pane, even for a
hot user. Operations that need neighbouring panes are then partitioned into time *blocks*, so that
no task has to process a user's entire history either.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    sequence,
    spark_partition_id,
    when,
)

from spendwatch.functions import moments
from spendwatch.functions.clock import DAY, floor_div, interval_index, interval_start
from spendwatch.functions.scores import is_finite
from spendwatch.schemas import WINDOW_KEY
from spendwatch.session import estimate_task_count
from spendwatch.settings import SlidingWindowSpec

PANE_KEY = ["user_id", "pane"]
BLOCK_KEY = ["user_id", "block"]

# With ten-second panes, a block is just under three hours.
BLOCK_PANES = 1024


def with_pane(events: DataFrame, slide: timedelta) -> DataFrame:
    """Add each event's ``pane`` index."""
    return events.withColumn("pane", interval_index("event_time", slide))


def pane_summaries(events: DataFrame, slide: timedelta, *extras: Column) -> DataFrame:
    """Return one summary per user and non-empty pane, plus any aggregates in ``extras``."""
    return (
        with_pane(events, slide)
        .groupBy(*PANE_KEY)
        .agg(*moments.summarize("amount"), *extras)
    )


def block_size(lookback_panes: int) -> int:
    """Return the panes per block, sized so that the lookback replicates at most an eighth."""
    return max(BLOCK_PANES, 8 * lookback_panes)


def assign_overlapping_blocks(
    panes: DataFrame, lookback_panes: int, panes_per_block: int
) -> DataFrame:
    """Add ``block`` and replicate each block's last ``lookback_panes`` panes into the next block.

    The copies are marked ``borrowed``. This overlap gives every pane its full lookback within its
    own block.
    """
    pane = col("pane")
    owner_block = floor_div(pane, panes_per_block)
    blocks = sequence(owner_block, floor_div(pane + lookback_panes, panes_per_block))
    return panes.withColumn("block", explode(blocks)).withColumn(
        "borrowed", col("block") != owner_block
    )


def window_summaries(
    transactions: DataFrame, window_spec: SlidingWindowSpec
) -> DataFrame:
    """Return one summary per user and non-empty window. ``row_count`` includes null amounts."""
    summarize = _partial_pane_summaries if window_spec.panes > 1 else pane_summaries
    panes = summarize(transactions, window_spec.slide, count("*").alias("row_count"))
    return merge_panes_into_windows(panes, window_spec)


def _partial_pane_summaries(
    events: DataFrame, slide: timedelta, *extras: Column
) -> DataFrame:
    """Like `pane_summaries`, but return one partial summary per user, pane and input task.

    A plain aggregation uses the session's shuffle partition count, so task size grows with the
    input. Here the task count grows instead. A skewed pane stays spread over as many tasks as it
    was read from.
    """
    events_with_task = with_pane(events, slide).withColumn(
        "_task", spark_partition_id()
    )
    grouped = events_with_task.repartition(
        estimate_task_count(events), *PANE_KEY, "_task"
    ).groupBy(*PANE_KEY, "_task")
    return grouped.agg(*moments.summarize("amount"), *extras).drop("_task")


def window_days(window_spec: SlidingWindowSpec) -> Column:
    """Return the start dates, as epoch days, of the windows containing the row's ``pane``."""
    window_starts = (
        interval_start(col("pane") - offset, window_spec.slide)
        for offset in (window_spec.panes - 1, 0)
    )
    return sequence(*(interval_index(start, DAY) for start in window_starts))


def aggregate_windows(
    summaries: DataFrame, window_spec: SlidingWindowSpec, *extras: Column
) -> DataFrame:
    """Return one summary per user and window, plus ``extras``. ``pane`` is the window's last pane.

    Panes are repartitioned by block *before* being exploded into windows. The aggregation also
    groups by block, so the exploded rows are never shuffled. Spark would size the tasks from the
    small pre-explode shuffle, so the partition count is set from the input size instead.
    """
    lookback_panes = window_spec.panes - 1
    panes_per_block = block_size(lookback_panes)
    pane = col("pane")
    block = col("block")
    last_panes = sequence(
        greatest(pane, block * panes_per_block),
        least(pane + lookback_panes, block * panes_per_block + (panes_per_block - 1)),
    )
    return (
        assign_overlapping_blocks(summaries, lookback_panes, panes_per_block)
        .repartition(estimate_task_count(summaries), *BLOCK_KEY)
        .withColumn("pane", explode(last_panes))
        .groupBy(*BLOCK_KEY, "pane")
        .agg(*moments.merge_summaries(), *extras)
    )


def window_bounds(window_spec: SlidingWindowSpec) -> list[Column]:
    """Return the start and end of the window whose last pane is the row's ``pane``."""
    end_pane = col("pane") + 1
    return [
        interval_start(end_pane - window_spec.panes, window_spec.slide).alias(
            "window_start"
        ),
        interval_start(end_pane, window_spec.slide).alias("window_end"),
    ]


def merge_panes_into_windows(
    summaries: DataFrame, window_spec: SlidingWindowSpec
) -> DataFrame:
    """Merge pane summaries, including ``row_count``, into every window that contains them."""
    if window_spec.panes > 1:
        summaries = aggregate_windows(
            summaries, window_spec, F.sum("row_count").alias("row_count")
        )
    return summaries.select(
        *window_bounds(window_spec), "user_id", "row_count", *moments.SUMMARY_COLUMNS
    )


def window_statistics(
    transactions: DataFrame, window_spec: SlidingWindowSpec = SlidingWindowSpec()
) -> DataFrame:
    """Compute count, mean, sample standard deviation and maximum per user and non-empty window.

    Rows with a null user or event time are dropped. Rows without a finite amount are counted, but
    excluded from the other three statistics.
    """
    amount = col("amount")
    cleaned = transactions.where(
        col("user_id").isNotNull() & col("event_time").isNotNull()
    ).withColumn("amount", when(is_finite(amount), amount))
    return window_summaries(cleaned, window_spec).select(
        *WINDOW_KEY, *moments.to_statistics(count="row_count")
    )
