"""Per-minute anomaly counters, updated incrementally as anomalies arrive."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendwatch.functions.clock import MINUTE, floor_time
from spendwatch.schemas import DOUBLE, LONG, TIME, required
from spendwatch.sources.tables import Sink
from spendwatch.streaming.runtime import StreamSettings, format_duration, start_query

COUNTERS = StructType(
    required(
        minute_start=TIME,
        total_anomalies=LONG,
        distinct_users=LONG,
        avg_z_score=DOUBLE,
        max_z_score=DOUBLE,
    )
)


def aggregate_minute_counters(
    anomalies: DataFrame, horizon: timedelta | None = None
) -> DataFrame:
    """Return a stream of running aggregates for the minutes updated by each batch.

    Streaming has no exact distinct count, so each user's first anomaly per minute is counted
    instead. State is then one small row per user and minute, distributed across tasks, rather than
    a set per minute. Without a ``horizon``, late data is always counted and state is never evicted.
    """
    by_minute = anomalies.select(
        floor_time("event_time", MINUTE).alias("minute_start"), "user_id", "z_score"
    )
    scores = by_minute.drop("user_id")
    users = _deduplicate_arrow_batches(by_minute.drop("z_score"))
    if horizon is not None:
        scores = scores.withWatermark("minute_start", format_duration(horizon))
        users = users.withWatermark("minute_start", format_duration(horizon))
    return (
        scores.unionByName(users.dropDuplicates(), allowMissingColumns=True)
        .groupBy("minute_start")
        .agg(
            count("z_score").alias("total_anomalies"),
            count("user_id").alias("distinct_users"),
            avg("z_score").alias("avg_z_score"),
            F.max("z_score").alias("max_z_score"),
        )
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without state or a shuffle.

    Streaming ``dropDuplicates`` does no map-side aggregation, so it would shuffle all of a hot
    user's anomalies for a minute to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def start_counters(
    anomalies: DataFrame,
    changes: Sink,
    settings: StreamSettings,
    horizon: timedelta | None = None,
) -> StreamingQuery:
    """Append each batch's updated counters to a changelog that dashboards can read as a stream."""
    return start_query(
        "counters",
        aggregate_minute_counters(anomalies, horizon),
        lambda batch: changes.append(batch.rows, batch.label),
        settings,
    )


def get_current_counters(changes: DataFrame) -> DataFrame:
    """Return the latest changelog row per minute, identified by the highest anomaly count."""
    latest = F.max(struct(*COUNTERS.names[1:])).alias("last")
    return changes.groupBy("minute_start").agg(latest).select("minute_start", "last.*")
