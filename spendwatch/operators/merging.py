"""Incrementally merge an event backlog into stored window statistics, without rereading history."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    current_timestamp,
    explode,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from spendwatch.functions import moments
from spendwatch.operators.panes import (
    PANE_KEY,
    window_days,
    merge_panes_into_windows,
    with_pane,
)
from spendwatch.schemas import DOUBLE, LONG, TEXT, WINDOW_KEY, WINDOW_METRICS, optional
from spendwatch.settings import SlidingWindowSpec

# Both extra columns are null for windows unaffected by the backlog.
MERGED_METRICS = StructType(
    WINDOW_METRICS.fields + optional(added_count=LONG, merge_action=TEXT)
)

# Pane summaries per topic partition, each with the highest offset it includes.
TOPIC_PANES = StructType(
    optional(partition_id=LONG, last_offset=LONG, user_id=TEXT, pane=LONG)
    + optional(n=LONG, mean=DOUBLE, m2=DOUBLE, low=DOUBLE, high=DOUBLE)
)


def filter_unread_messages(messages: DataFrame, consumed_panes: DataFrame) -> DataFrame:
    """Keep messages after their partition's last offset in ``consumed_panes`` (`TOPIC_PANES`)."""
    last_offsets = consumed_panes.groupBy("partition_id").agg(
        F.max("last_offset").alias("last_offset")
    )
    is_consumed = (messages["partition_id"] == last_offsets["partition_id"]) & (
        messages["msg_offset"] <= last_offsets["last_offset"]
    )
    return messages.join(last_offsets, is_consumed, "left_anti")


def topic_panes(
    events: DataFrame, window_spec: SlidingWindowSpec = SlidingWindowSpec()
) -> DataFrame:
    """Aggregate topic events into `TOPIC_PANES` summaries."""
    by_pane = with_pane(events, window_spec.slide).groupBy("partition_id", *PANE_KEY)
    return by_pane.agg(
        F.max("msg_offset").alias("last_offset"), *moments.summarize("amount")
    )


def explode_window_days(
    df: DataFrame, window_spec: SlidingWindowSpec = SlidingWindowSpec()
) -> DataFrame:
    """Emit each row once per ``day`` on which a window containing its pane starts."""
    return df.withColumn("day", explode(window_days(window_spec)))


def filter_by_window_days(
    df: DataFrame,
    days: Collection[int],
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
) -> DataFrame:
    """Keep rows whose pane belongs to a window starting on one of ``days``."""
    start_days = window_days(window_spec)
    return df.where(arrays_overlap(start_days, lit(list(days)).cast("array<long>")))


def upsert_window_metrics(
    existing_metrics: DataFrame,
    panes: DataFrame,
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
) -> DataFrame:
    """Upsert pane summaries into ``existing_metrics`` and return all windows, changed or not."""
    new_summaries = merge_panes_into_windows(
        panes.withColumn("row_count", col("n")), window_spec
    ).select(*WINDOW_KEY, struct(*moments.SUMMARY_COLUMNS).alias("new"))
    old = col("old")
    new = col("new")
    merged = col("both")
    is_existing = col("event_count").isNotNull()
    joined = (
        existing_metrics.join(new_summaries, WINDOW_KEY, "full")
        .withColumn("old", when(is_existing, struct(*moments.from_statistics())))
        .withColumn("both", moments.combine_summaries(old, new))
    )
    updates = {
        "event_count": merged["n"],
        "mean_amount": merged["mean"],
        "stddev_amount": moments.sample_stddev(merged),
        "max_amount": greatest(old["high"], new["high"]),
        "inserted_at": current_timestamp(),
    }
    has_new_events = new.isNotNull()
    upserted_columns = {
        name: when(has_new_events, updates[name]).otherwise(col(name))
        for name in updates
    }
    return joined.select(
        *WINDOW_KEY,
        *moments.alias_columns(upserted_columns),
        new["n"].alias("added_count"),
        when(has_new_events & is_existing, "update")
        .when(has_new_events, "insert")
        .alias("merge_action"),
    )
