"""Score events against baselines in Spark's state store, without reading a metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    pmod,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from spendwatch.functions.clock import MILLISECOND
from spendwatch.functions.scores import exceeds_with_margin
from spendwatch.operators.baselines import LatestWindow
from spendwatch.operators.panes import PANE_KEY, with_pane
from spendwatch.operators.scoring import with_z_score
from spendwatch.schemas import BOOLEAN, DOUBLE, TEXT, TIME, optional, required
from spendwatch.session import get_shuffle_partitions
from spendwatch.sources.folders import write_concurrently
from spendwatch.sources.tables import Sink, add_inserted_at
from spendwatch.streaming import pane_state
from spendwatch.streaming.runtime import (
    MicroBatch,
    StreamSettings,
    format_duration,
    start_union_query,
)

SCORES = StructType(
    required(user_id=TEXT, event_time=TIME, amount=DOUBLE, window_mean=DOUBLE)
    + optional(window_stddev=DOUBLE)
    + required(z_score=DOUBLE, flagged=BOOLEAN)
)

_QUERY_NAME = "stateful_scoring"
_BUCKETS_PER_PARTITION = 16
_USERS_PER_BUCKET = 32


def _get_bucket_count(settings: StreamSettings) -> int:
    """Return the number of user hash buckets. Like the partition count, it is fixed on first start."""
    count_file = settings.checkpoints / _QUERY_NAME / "buckets"
    if not count_file.exists():
        min_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(count_file.spark)
        count_file.write_text(
            str(max(min_buckets, settings.expected_users // _USERS_PER_BUCKET))
        )
    return int(count_file.read_text())


def compute_pane_baselines(
    events: DataFrame, policy: LatestWindow, settings: StreamSettings
) -> DataFrame:
    """Return a stream of baselines for each user and pane in a batch, excluding late panes.

    Raw events never reach the state function: each task pre-aggregates them into pane summaries,
    so a high-volume user adds few rows. State holds each user's panes within the allowed lateness,
    plus the preceding pane, and expires once the user has been idle for the policy's ``max_age``.

    Each state function call costs milliseconds, so it processes a hash bucket of a few dozen users
    at a time. A batch reads and writes only the buckets of its own users.
    """
    lateness = settings.lateness + policy.slide
    max_gap = None if policy.max_age is None else policy.max_age // policy.slide
    state_func = pane_state.make_baseline_state_func(
        slide_ms=policy.slide // MILLISECOND,
        lateness_ms=lateness // MILLISECOND,
        max_gap=max_gap,
    )
    timeout = (
        GroupStateTimeout.NoTimeout
        if max_gap is None
        else GroupStateTimeout.EventTimeTimeout
    )
    pane_start_ms = col("pane") * (policy.slide // MILLISECOND)
    min_ms, max_ms = map(lit, pane_state.TIMESTAMP_RANGE_MS)
    return (
        with_pane(events, policy.slide)
        .select(*PANE_KEY, "amount")
        .mapInArrow(pane_state.summarize_panes, pane_state.PARTIAL_STATS_SCHEMA)
        .withColumn(
            "pane_start",
            timestamp_millis(least(greatest(pane_start_ms, min_ms), max_ms)),
        )
        .withWatermark("pane_start", format_duration(lateness))
        .withColumn(
            "bucket", pmod(xxhash64("user_id"), lit(_get_bucket_count(settings)))
        )
        .groupBy("bucket")
        .applyInPandasWithState(
            state_func,
            pane_state.BASELINE_SCHEMA,
            pane_state.STATE_SCHEMA,
            "update",
            timeout,
        )
    )


def start_stateful_scoring(
    events: DataFrame,
    score_sink: Sink,
    late_sink: Sink,
    policy: LatestWindow,
    settings: StreamSettings,
    *,
    flags_only: bool = False,
) -> StreamingQuery:
    """Append a score for every event that has a baseline, or only for outliers if ``flags_only``.

    For input in event-time order, results match the batch detector regardless of batch boundaries.
    An event whose pane ended at least ``settings.lateness`` before the start of the latest pane in
    earlier batches goes to ``late_sink`` instead, because its baseline may have been evicted.
    """

    def process_batch(
        batch: MicroBatch, baselines: DataFrame, batch_events: DataFrame
    ) -> None:
        pane_events = with_pane(batch_events, policy.slide)
        scored = with_z_score(
            pane_events.join(baselines.where("has_baseline"), PANE_KEY)
        ).withColumn("flagged", exceeds_with_margin(col("z_score"), settings.threshold))
        output = scored.where("flagged") if flags_only else scored
        late_events = pane_events.join(baselines, PANE_KEY, "left_anti")
        write_concurrently(
            batch_events.sparkSession,
            lambda: score_sink.append(add_inserted_at(output), batch.label),
            lambda: late_sink.append(
                late_events.withColumn("reason", lit("late")), batch.label
            ),
        )

    streams = [compute_pane_baselines(events, policy, settings), events]
    return start_union_query(_QUERY_NAME, streams, process_batch, settings)
