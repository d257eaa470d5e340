"""Query the append-only metrics log, where every write of a window adds a new *revision*.

A window's event count never decreases, so the revision with the highest count is the current one,
even if a job that lost its state later wrote a lower count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    rank,
    spark_partition_id,
    struct,
    unix_micros,
)

from spendwatch.functions import moments
from spendwatch.functions.clock import HOUR, floor_time, to_microseconds
from spendwatch.schemas import BASELINES, WINDOW_KEY, WINDOW_METRICS
from spendwatch.settings import WINDOW_LENGTH

# The current revision sorts highest. The statistics come last, as deterministic tie-breakers.
_REVISION_ORDER = ["event_count", "inserted_at", "mean_amount", "stddev_amount"]


def _max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extras: Column
) -> DataFrame:
    """Return the maximum row per key. Aggregating shuffles only one row per key and input task."""
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order_by)).alias("_best"), *extras)
    return max_rows.select("*", "_best.*").drop("_best")


def get_current_revisions(log: DataFrame) -> DataFrame:
    """Deduplicate the log to the current revision per user and window, with ``revision_count``."""
    revision_count = count("*").alias("revision_count")
    current_revisions = _max_row_per_key(
        log, WINDOW_KEY, [*_REVISION_ORDER, "max_amount"], revision_count
    )
    return current_revisions.select(*WINDOW_METRICS.names, "revision_count")


def current_baselines(log: DataFrame) -> DataFrame:
    """Return the current revision of each user's latest window by ``window_end``."""
    return _max_row_per_key(log, ["user_id"], ["window_end", *_REVISION_ORDER]).select(
        *BASELINES.names
    )


def baseline_sort_key() -> Column:
    """Return a struct sort key matching the ordering used by `current_baselines`."""
    return struct("window_end", *_REVISION_ORDER)


def newest_window_rows(log: DataFrame) -> DataFrame:
    """Return every revision of each user's latest window by ``window_end``, including duplicates.

    Spark pushes the rank filter below the shuffle, so each task emits only its own latest rows.
    Rows are ranked per input task because the number of ties is unbounded.
    """
    newest_first = Window.partitionBy("user_id", "_task").orderBy(desc("window_end"))
    candidates = (
        log.withColumn("_task", spark_partition_id())
        .withColumn("_rank", rank().over(newest_first))
        .where(col("_rank") == 1)
    )
    latest_windows = log.groupBy("user_id").agg(F.max("window_end").alias("window_end"))
    return candidates.join(latest_windows, latest_windows.columns, "left_semi").select(
        *log.columns
    )


def roll_up_windows(
    log: DataFrame, period: timedelta = HOUR, window_length: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Roll up stored windows of ``window_length`` into statistics per user and ``period_start``.

    Sliding windows overlap, so only the epoch-aligned tumbling ones are used, to avoid double
    counting.
    """
    start_micros = unix_micros("window_start")
    end_micros = unix_micros("window_end")
    tumbling_windows = log.where(
        (start_micros % to_microseconds(window_length) == 0)
        & (end_micros - start_micros == to_microseconds(window_length))
    )
    period_start = floor_time("window_start", period).alias("period_start")
    return (
        get_current_revisions(tumbling_windows)
        .select("user_id", period_start, *moments.from_statistics())
        .groupBy("user_id", "period_start")
        .agg(*moments.merge_summaries())
        .select("user_id", "period_start", *moments.to_statistics())
    )
