"""Per-user window statistics on a stream.

Short batches update the few affected windows in Spark's state store. Long batches compute their
windows from the panes in `OpenPaneStore` instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from spendwatch.functions import moments
from spendwatch.sources.tables import Sink, add_inserted_at
from spendwatch.streaming.open_panes import OpenPaneStore
from spendwatch.streaming.runtime import (
    MicroBatch,
    StreamSettings,
    format_duration,
    get_watermark_offset,
    shift_timestamp,
    start_query,
)


def aggregate_running_windows(
    events: DataFrame, arrival: str, settings: StreamSettings
) -> DataFrame:
    """Compute statistics per user and window, with the latest ``arrival`` as ``last_arrival``.

    A window closes, and its state is evicted, once the maximum event time is ``settings.lateness``
    past its end. A late event still updates any of its windows that remain open. Map-side
    aggregation means a hot user puts no more load on the state store than any other.
    """
    length = format_duration(settings.windows.length)
    slide = format_duration(settings.windows.slide)
    offset = get_watermark_offset(settings.windows.slide)
    summaries = (
        events.withColumn("event_time", shift_timestamp("event_time", offset))
        .withWatermark("event_time", format_duration(settings.lateness))
        .groupBy("user_id", window("event_time", length, slide).alias("span"))
        .agg(*moments.summarize("amount"), F.max(arrival).alias("last_arrival"))
    )
    bounds = {
        f"window_{bound}": shift_timestamp(col("span")[bound], -offset)
        for bound in ("start", "end")
    }
    return summaries.select(
        *moments.alias_columns(bounds),
        "user_id",
        *moments.to_statistics(),
        "last_arrival",
    )


def start_window_query(
    name: str,
    events: DataFrame,
    arrival: str,
    handler: Callable[[MicroBatch, DataFrame], None],
    settings: StreamSettings,
    *,
    final: bool = False,
) -> StreamingQuery:
    """Call ``handler`` with each batch and the windows it updates (or closes, if ``final``)."""
    pane_store = OpenPaneStore(name, arrival, settings)
    if pane_store.in_use():
        return start_query(
            name,
            events.select(*dict.fromkeys(["user_id", "event_time", "amount", arrival])),
            lambda batch: pane_store.advance(
                batch, batch.rows, partial(handler, batch), final=final
            ),
            settings,
        )
    return start_query(
        name,
        aggregate_running_windows(events, arrival, settings),
        lambda batch: handler(batch, batch.rows),
        settings,
        output_mode="append" if final else "update",
        idle_batches=final,
    )


def start_metrics(
    events: DataFrame, arrival: str, metrics: Sink, settings: StreamSettings
) -> StreamingQuery:
    """Append a revision of every window that a batch updates."""
    return start_window_query(
        "metrics", events, arrival, partial(_append_metrics, metrics), settings
    )


def start_final_metrics(
    events: DataFrame, arrival: str, metrics: Sink, settings: StreamSettings
) -> StreamingQuery:
    """Append each window once, when it closes. This avoids revisions at the cost of latency."""
    handler = partial(_append_metrics, metrics)
    return start_window_query(
        "final_metrics", events, arrival, handler, settings, final=True
    )


def _append_metrics(metrics: Sink, batch: MicroBatch, windows: DataFrame) -> None:
    metrics.append(add_inserted_at(windows), batch.label)
