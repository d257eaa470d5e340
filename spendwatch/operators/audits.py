"""Health checks for the topic and result tables, and simulations for capacity planning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from spendwatch.functions.clock import (
    SECOND,
    floor_div,
    to_utc,
    interval_index,
    interval_start,
    to_microseconds,
    gap_exceeds,
    utc_date,
)
from spendwatch.operators.messages import payload_bytes
from spendwatch.operators.ordered import OrderedScan
from spendwatch.operators.panes import with_pane
from spendwatch.schemas import DATE_COLUMN, METRIC_COLUMNS, TRANSACTION_KEY, WINDOW_KEY
from spendwatch.settings import ALLOWED_LATENESS, TRIGGER_INTERVAL, SlidingWindowSpec
from spendwatch.sources.folders import materialize

_WORD_BITS = 64
_TRIGGERS_PER_BLOCK = 4096


def audit_revisions(metrics_log: DataFrame) -> DataFrame:
    """Count the log's rows, windows, duplicates and state resets per date.

    ``repeated_rows`` counts duplicate revisions of a window. ``reset_windows`` counts windows whose
    event count decreased, which indicates state loss. Duplicates are aggregated before sorting.
    """
    revisions = metrics_log.groupBy(*METRIC_COLUMNS).agg(
        count("*").alias("rows"),
        F.min("inserted_at").alias("first"),
        F.max("inserted_at").alias("last"),
    )
    higher_count_frame = (
        Window.partitionBy(*WINDOW_KEY)
        .orderBy(desc("event_count"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    window_stats = (
        revisions.withColumn(
            "reset", F.min("first").over(higher_count_frame) < col("last")
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("distinct_rows"),
            bool_or("reset").alias("reset"),
        )
    )
    return window_stats.groupBy(utc_date("window_start").alias(DATE_COLUMN)).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("window_count"),
        F.max("rows").alias("max_revisions"),
        F.sum(col("rows") - col("distinct_rows")).alias("repeated_rows"),
        count_if("reset").alias("reset_windows"),
    )


def table_health(
    df: DataFrame,
    time_column: str,
    now: datetime,
    max_staleness: timedelta,
    retention: timedelta,
) -> DataFrame:
    """Return a one-row summary of a result table's freshness and rows past retention."""
    current_time = lit(to_utc(now))
    last_write = F.max("inserted_at")
    status = (
        when(last_write.isNull(), "empty")
        .when(gap_exceeds(last_write, current_time, max_staleness), "stale")
        .otherwise("ok")
    )
    return df.agg(
        status.alias("status"),
        last_write.alias("last_write"),
        F.max(time_column).alias("newest_time"),
        count("*").alias("row_count"),
        count_if(gap_exceeds(time_column, current_time, retention)).alias(
            "expired_rows"
        ),
    )


def flag_delays(anomalies: DataFrame, deadlines: Mapping[str, timedelta]) -> DataFrame:
    """Summarise event-to-first-flag latency per date, with counts within each deadline."""
    first_flags = anomalies.groupBy(*TRANSACTION_KEY).agg(
        F.min("inserted_at").alias("flagged_at")
    )
    delay = unix_micros("flagged_at") - unix_micros("event_time")
    return first_flags.groupBy(utc_date("event_time").alias(DATE_COLUMN)).agg(
        count("*").alias("transaction_count"),
        *(
            count_if(delay <= to_microseconds(limit)).alias(name)
            for name, limit in deadlines.items()
        ),
        avg(delay / to_microseconds(SECOND)).alias("mean_seconds"),
        F.max(delay / to_microseconds(SECOND)).alias("max_seconds"),
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report the load, missing offsets and key skew of each topic partition."""
    has_key = col("msg_key").isNotNull()
    partition_stats = (
        messages.groupBy("partition_id", "msg_key")
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            F.sum(payload_bytes()).alias("bytes"),
        )
        .groupBy("partition_id")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum("bytes").alias("payload_bytes"),
            count_if(has_key).alias("distinct_keys"),
            F.max(when(has_key, col("messages")).otherwise(0)).alias("top_key_count"),
        )
    )
    missing_offsets = (
        col("last_offset") - col("first_offset") + 1 - col("message_count")
    )
    return partition_stats.join(_offset_runs(messages), "partition_id").select(
        "partition_id",
        "message_count",
        "first_offset",
        "last_offset",
        missing_offsets.alias("missing_offsets"),
        (col("runs") - 1).alias("gap_count"),
        "payload_bytes",
        "distinct_keys",
        "top_key_count",
    )


def _offset_runs(messages: DataFrame) -> DataFrame:
    """Count the runs of consecutive offsets in each partition without sorting.

    A run starts at an offset whose predecessor is missing. Offsets and their successors are encoded
    as bitmaps grouped by 64-bit word, which shrinks the shuffle 64-fold and distributes each topic
    partition across all tasks.
    """
    offset = col("msg_offset")

    def build_bitmap(position: Column) -> Column:
        bit = call_function(
            "shiftleft",
            lit(1).cast("long"),
            pmod(position, lit(_WORD_BITS)).cast("int"),
        )
        return bit_or(
            when(floor_div(position, _WORD_BITS) == col("word"), bit).otherwise(0)
        )

    word_indices = sequence(
        floor_div(offset, _WORD_BITS), floor_div(offset + 1, _WORD_BITS)
    )
    run_starts = build_bitmap(offset).bitwiseAND(bitwise_not(build_bitmap(offset + 1)))
    return (
        messages.select("partition_id", offset, explode(word_indices).alias("word"))
        .groupBy("partition_id", "word")
        .agg(bit_count(run_starts).alias("runs"))
        .groupBy("partition_id")
        .agg(F.sum("runs").alias("runs"))
    )


def _with_high_water_mark(pane_counts: DataFrame) -> DataFrame:
    """Add ``high_water``, the maximum ``latest`` event time across all earlier triggers."""
    pane_counts = materialize(pane_counts)
    trigger = col("trigger")
    triggers = pane_counts.groupBy(trigger).agg(F.max("latest").alias("latest"))
    exclusive_scan = OrderedScan(
        [], trigger, floor_div(trigger, _TRIGGERS_PER_BLOCK), strict=True
    )
    high_water_marks = exclusive_scan.maxima(triggers, {"high_water": col("latest")})
    return pane_counts.join(high_water_marks.drop("latest"), "trigger")


def _count_closed_windows(windows: SlidingWindowSpec, delay: timedelta) -> Column:
    """Count the windows containing the row's pane that are closed at this watermark delay."""
    watermark_pane = floor_div(
        unix_micros("high_water") - to_microseconds(delay),
        to_microseconds(windows.slide),
    )
    return least(greatest(watermark_pane - col("pane"), lit(0)), lit(windows.panes))


def late_events_by_delay(
    events: DataFrame,
    arrival_column: str,
    delay_seconds: Sequence[int],
    windows: SlidingWindowSpec = SlidingWindowSpec(),
    trigger_interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Count the events that would miss none, some or all of their windows per watermark delay."""
    pane_counts = (
        with_pane(events, windows.slide)
        .groupBy(
            interval_index(arrival_column, trigger_interval).alias("trigger"), "pane"
        )
        .agg(count("*").alias("events"), F.max("event_time").alias("latest"))
    )

    def summarize_lateness(seconds: int) -> Column:
        missed_windows = _count_closed_windows(windows, timedelta(seconds=seconds))
        weights = {
            "complete_count": missed_windows == 0,
            "partial_count": (missed_windows > 0) & (missed_windows < windows.panes),
            "lost_count": missed_windows == windows.panes,
            "missed_windows": missed_windows,
        }
        totals = [
            coalesce(F.sum(weight.cast("long") * col("events")), lit(0)).alias(name)
            for name, weight in weights.items()
        ]
        return struct(lit(seconds).alias("delay_seconds"), *totals)

    rows = array(*map(summarize_lateness, delay_seconds))
    return (
        _with_high_water_mark(pane_counts)
        .agg(rows.alias("rows"))
        .select(inline("rows"))
    )


def load_by_trigger(
    events: DataFrame,
    arrival_column: str,
    windows: SlidingWindowSpec = SlidingWindowSpec(),
    lateness: timedelta = ALLOWED_LATENESS,
    trigger_interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Count each trigger's events, its distinct users and the metric rows it would write.

    Windows are counted without enumerating them. Each pane contributes the windows that are still
    open and not shared with the user's previous pane in the same trigger.
    """
    pane = col("pane")
    previous_pane = lag(pane).over(
        Window.partitionBy("trigger", "user_id").orderBy(pane)
    )
    pane_counts = (
        with_pane(events, windows.slide)
        .groupBy(
            interval_index(arrival_column, trigger_interval).alias("trigger"),
            "user_id",
            pane,
        )
        .agg(count("*").alias("events"), F.max("event_time").alias("latest"))
        .withColumn("step", pane - previous_pane)
        .groupBy("trigger", pane, least("step", lit(windows.panes)).alias("unshared"))
        .agg(
            count("*").alias("panes"),
            count_if(col("step").isNull()).alias("users"),
            F.sum("events").alias("events"),
            F.max("latest").alias("latest"),
        )
    )
    open_windows = windows.panes - _count_closed_windows(windows, lateness)
    return (
        _with_high_water_mark(pane_counts)
        .groupBy(
            interval_start(col("trigger"), trigger_interval).alias("trigger_start")
        )
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("users").alias("user_count"),
            F.sum(col("panes") * least("unshared", open_windows)).alias("metric_rows"),
        )
    )
