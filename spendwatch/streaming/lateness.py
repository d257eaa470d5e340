"""Metrics on late data that the watermark would otherwise drop silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from spendwatch.functions.clock import MILLISECOND, floor_time, interval_index
from spendwatch.schemas import LONG, TEXT, TIME, optional
from spendwatch.session import cached
from spendwatch.sources.folders import Folder
from spendwatch.sources.tables import BatchLog, add_inserted_at
from spendwatch.streaming.runtime import MicroBatch, StreamSettings, shift_timestamp

# Late events missed at least one of their windows; lost events missed them all. ``dropped_updates``
# counts the missed windows. ``next_watermark`` is the watermark applied to the next batch.
LATENESS_REPORT = StructType(
    optional(query_id=TEXT, batch_id=LONG, watermark=TIME, next_watermark=TIME)
    + optional(events=LONG, late_events=LONG, lost_events=LONG, dropped_updates=LONG)
    + optional(inserted_at=TIME)
)


class LatenessReport:
    """A table with one row per batch of a windowed query, computed from that batch's events."""

    def __init__(self, folder: Folder) -> None:
        self._table = BatchLog(folder / "lateness", LATENESS_REPORT, "inserted_at")
        self._upcoming: dict[tuple[str, int], int | None] = {}

    def record(
        self, batch: MicroBatch, events: DataFrame, settings: StreamSettings
    ) -> None:
        """Write a batch's metrics. Call from the batch handler so a failure cannot lose the row."""
        slide = settings.windows.slide
        panes_per_window = settings.windows.panes
        watermark = timestamp_micros(lit(self._watermark(batch)).cast("long"))
        pane_lag = interval_index(watermark, slide) - interval_index(
            "event_time", slide
        )
        missed_windows = least(greatest(pane_lag, lit(0)), lit(panes_per_window))
        candidate_watermark = shift_timestamp(
            floor_time(F.max("event_time"), MILLISECOND), -settings.lateness
        )
        metrics = events.agg(
            lit(batch.query_id).alias("query_id"),
            lit(batch.number).alias("batch_id"),
            watermark.alias("watermark"),
            greatest(watermark, candidate_watermark).alias("next_watermark"),
            count("*").alias("events"),
            count_if(missed_windows > 0).alias("late_events"),
            count_if(missed_windows == panes_per_window).alias("lost_events"),
            coalesce(F.sum(missed_windows), lit(0)).alias("dropped_updates"),
        )
        with cached(metrics) as cached_metrics:
            self._table.append(add_inserted_at(cached_metrics), batch.label)
            (next_watermark,) = cached_metrics.select(
                unix_micros("next_watermark")
            ).first()
        self._upcoming = {(batch.query_id, batch.number + 1): next_watermark}

    def read(self) -> DataFrame:
        return self._table.read()

    def _watermark(self, batch: MicroBatch) -> int | None:
        """Return the batch's watermark in epoch microseconds, reading the table after a restart."""
        if (batch.query_id, batch.number) in self._upcoming:
            return self._upcoming[batch.query_id, batch.number]
        is_earlier = (col("query_id") == batch.query_id) & (
            col("batch_id") < batch.number
        )
        return (
            self.read()
            .where(is_earlier)
            .agg(unix_micros(F.max("next_watermark")))
            .first()[0]
        )
