"""Deferred scoring against complete windows on an out-of-order stream.

Each event is buffered until the watermark passes the start of its pane, at which point its baseline
is final. Spark's built-in stateful operators drop late rows silently and cannot be flushed at the
end of the input, so state is stored as two small snapshots alongside the checkpoint: the pending
events and the pane summaries for the last few minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendwatch.functions import moments
from spendwatch.functions.clock import MILLISECOND, floor_time, to_microseconds
from spendwatch.functions.scores import exceeds_with_margin
from spendwatch.operators.baselines import ClosedWindow
from spendwatch.operators.messages import decode
from spendwatch.operators.panes import PANE_KEY, pane_summaries
from spendwatch.operators.scoring import flag_against_panes, score_against_panes
from spendwatch.operators.validation import (
    filter_accepted,
    reject_where,
    filter_rejected,
)
from spendwatch.schemas import (
    ADDRESS,
    ADDRESS_COLUMNS,
    DOUBLE,
    LONG,
    TEXT,
    TIME,
    optional,
)
from spendwatch.sources.folders import write_concurrently
from spendwatch.sources.snapshots import SnapshotTable
from spendwatch.sources.tables import Sink, conform_to_schema, add_inserted_at
from spendwatch.streaming.results import ResultTables
from spendwatch.streaming.runtime import MicroBatch, StreamSettings, start_union_query

_QUERY_NAME = "patient_scoring"

# The score is null if the event's baseline is empty.
SCORE_SCHEMA = StructType(
    ADDRESS + optional(event_time=TIME, user_id=TEXT, z_score=DOUBLE)
)

_PENDING_EVENT_SCHEMA = StructType(
    ADDRESS
    + optional(
        event_time=TIME, user_id=TEXT, amount=DOUBLE, location=TEXT, device_id=TEXT
    )
)
_PANE_SCHEMA = StructType(
    optional(user_id=TEXT, pane=LONG, latest=TIME)
    + optional(n=LONG, mean=DOUBLE, m2=DOUBLE, low=DOUBLE, high=DOUBLE)
)


class DeferredScorer:
    """Flags outliers against complete closed windows and quarantines late messages.

    If ``scores`` is given, every scored event is appended to it using `SCORE_SCHEMA`.
    """

    def __init__(
        self, tables: ResultTables, settings: StreamSettings, scores: Sink | None = None
    ) -> None:
        self._tables = tables
        self._settings = settings
        self._scores = scores
        self._policy = ClosedWindow(settings.windows.length, settings.windows.slide)
        # Batch n writes version 2n. A flush after it writes version 2n + 1.
        self.waiting = SnapshotTable(
            settings.checkpoints / _QUERY_NAME / "waiting", _PENDING_EVENT_SCHEMA
        )
        self.panes = SnapshotTable(
            settings.checkpoints / _QUERY_NAME / "panes", _PANE_SCHEMA
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        decoded = decode(messages).drop("timestamp_text")
        return start_union_query(_QUERY_NAME, [decoded], self._process, self._settings)

    def flush(self, query: StreamingQuery) -> None:
        """Score all pending events. Call after the query has consumed all input and stopped.

        The query can be restarted afterwards without rescoring those events.
        """
        version = self.panes.version()
        if version is not None:
            pending_events = self.waiting.read(before=version + 1)
            for write in (self._store_flags, self._store_scores):
                write(
                    pending_events, self.panes.read(), f"{query.id}-flush-{version:09d}"
                )
            self.waiting.write(pending_events.limit(0), version + 1)

    def outcomes(self) -> DataFrame:
        """Return each message's current processing outcome. Requires the ``scores`` table."""
        score = col("z_score")
        rejected_outcome = when(col("reason") == "late", "late").otherwise("invalid")
        scored_outcome = (
            when(score.isNull(), "no_baseline")
            .when(exceeds_with_margin(score, self._settings.threshold), "flagged")
            .otherwise("normal")
        )
        return (
            self._scores.read()
            .select(*ADDRESS_COLUMNS, scored_outcome.alias("outcome"), score)
            .union(
                self._tables.rejects.read().select(
                    *ADDRESS_COLUMNS, rejected_outcome, lit(None)
                )
            )
            .union(
                self.waiting.read().select(*ADDRESS_COLUMNS, lit("waiting"), lit(None))
            )
        )

    def _process(self, batch: MicroBatch, messages: DataFrame) -> None:
        version = 2 * batch.number
        previous_panes = self.panes.read(before=version)
        watermark, next_watermark = self._watermarks(
            previous_panes, filter_accepted(messages)
        )
        event_time_us = unix_micros("event_time")
        validated = reject_where(messages, event_time_us <= lit(watermark), "late")

        def write_rejects() -> None:
            self._tables.rejects.append(filter_rejected(validated), batch.label)

        if next_watermark is None:
            write_rejects()
            return

        slide = self._policy.slide
        new_events = conform_to_schema(
            filter_accepted(validated), _PENDING_EVENT_SCHEMA
        )
        events = new_events.unionByName(self.waiting.read(before=version))
        panes = (
            pane_summaries(new_events, slide, F.max("event_time").alias("latest"))
            .unionByName(previous_panes)
            .groupBy(*PANE_KEY)
            .agg(*moments.merge_summaries(), F.max("latest").alias("latest"))
        )
        first_pending_pane = next_watermark // to_microseconds(slide) + 1
        is_pending = event_time_us >= first_pending_pane * to_microseconds(slide)
        should_retain = col("pane") >= first_pending_pane - self._policy.panes - 1
        write_concurrently(
            messages.sparkSession,
            write_rejects,
            lambda: self._store_flags(events.where(~is_pending), panes, batch.label),
            lambda: self._store_scores(events.where(~is_pending), panes, batch.label),
            lambda: self.waiting.write(events.where(is_pending), version),
            lambda: self.panes.write(panes.where(should_retain), version),
        )

    def _watermarks(
        self, previous_panes: DataFrame, events: DataFrame
    ) -> tuple[int | None, int | None]:
        """Return the watermarks for this batch and the next, in epoch microseconds."""
        timestamps = events.select("event_time").unionByName(
            previous_panes.select("latest"), allowMissingColumns=True
        )
        max_times = [F.max("latest"), greatest(F.max("latest"), F.max("event_time"))]
        delay_us = to_microseconds(self._settings.lateness)
        watermarks = [
            unix_micros(floor_time(time, MILLISECOND)) - delay_us for time in max_times
        ]
        return tuple(timestamps.agg(*watermarks).first())

    def _store_flags(
        self, events: DataFrame, panes: DataFrame, batch_label: str
    ) -> None:
        anomalies = flag_against_panes(
            events, panes, self._policy, self._settings.threshold
        )
        self._tables.anomalies.append(add_inserted_at(anomalies), batch_label)

    def _store_scores(
        self, events: DataFrame, panes: DataFrame, batch_label: str
    ) -> None:
        if self._scores is not None:
            self._scores.append(
                score_against_panes(events, panes, self._policy), batch_label
            )
