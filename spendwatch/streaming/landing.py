"""Ingest the topic into tables of rejected messages and optionally deduplicated transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from spendwatch.functions.clock import MILLISECOND, gap_exceeds
from spendwatch.operators.messages import decode, decoded_events, drop_accepted_payloads
from spendwatch.operators.validation import reject_where, filter_rejected
from spendwatch.schemas import TRANSACTION_KEY
from spendwatch.sources.folders import write_concurrently
from spendwatch.sources.tables import Sink
from spendwatch.sources.topics import FolderTopic
from spendwatch.streaming.runtime import (
    MicroBatch,
    QueryGroup,
    StreamSettings,
    format_duration,
    start_union_query,
    start_query,
)

# Messages that reach the broker more than this long after their event time are rejected as too old.
DEDUP_HORIZON = timedelta(minutes=10)


def deduplicate_transactions(events: DataFrame, state_ttl: timedelta) -> DataFrame:
    """Keep the earliest message per transaction, with its broker time as ``received_at``.

    Uses an aggregation because ``dropDuplicates`` would shuffle every duplicate and keep an
    arbitrary one. A transaction is new if all of its messages so far arrived in the same batch.

    State is evicted once *broker* time is ``state_ttl`` past the transaction's event time: the
    watermark is computed from broker time, and its metadata is then moved to the event time in the
    grouping key. This prevents a producer with clock skew from making other messages late.
    """
    watermarked = events.withWatermark("broker_time", format_duration(state_ttl))
    watermark_metadata = watermarked.schema["broker_time"].metadata
    received_at = timestamp_micros(unix_micros("broker_time")).alias("received_at")
    batch_time = col("batch_time")
    return (
        watermarked.select(
            "user_id",
            col("event_time").alias("event_time", metadata=watermark_metadata),
            # Add zero to normalize -0.0 to 0.0, since state keys are compared bytewise.
            (col("amount") + 0.0).alias("amount"),
            struct(received_at, "location", "device_id", "injected_anomaly").alias(
                "copy"
            ),
            current_timestamp().alias("batch_time"),
        )
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.min("copy").alias("first"),
            (F.min(batch_time) == F.max(batch_time)).alias("new"),
        )
        .where("new")
        .select(*TRANSACTION_KEY, "first.*")
    )


def start_quarantine(
    decoded: DataFrame, rejects: Sink, settings: StreamSettings
) -> StreamingQuery:
    """Append decoded messages that have a rejection ``reason``, including their raw payloads."""
    return start_query(
        "quarantine",
        filter_rejected(decoded),
        lambda batch: rejects.append(batch.rows, batch.label),
        settings,
    )


def start_decoding(
    messages: DataFrame,
    events_topic: FolderTopic,
    rejects: Sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Decode once for all downstream queries, publishing valid events and quarantining the rest."""

    def route_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        valid_events = decoded_events(batch_df).withColumnRenamed(
            "broker_time", "received_at"
        )
        write_concurrently(
            batch_df.sparkSession,
            lambda: events_topic.publish(valid_events, batch.label),
            lambda: rejects.append(filter_rejected(batch_df), batch.label),
        )

    decoded = drop_accepted_payloads(decode(messages))
    return start_union_query("decoding", [decoded], route_batch, settings)


def start_landing(
    messages: DataFrame,
    transactions: Sink,
    rejects: Sink,
    settings: StreamSettings,
    horizon: timedelta = DEDUP_HORIZON,
) -> QueryGroup:
    """Append deduplicated transactions and quarantine messages that are invalid or too old.

    Messages may be read up to ``settings.lateness`` out of broker order.
    """
    is_too_old = gap_exceeds("event_time", "broker_time", horizon)
    validated = reject_where(decode(messages), is_too_old, "too_old")
    deduplicated = deduplicate_transactions(
        decoded_events(validated), horizon + settings.lateness + MILLISECOND
    )

    def write_batch(batch: MicroBatch) -> None:
        transactions.append(batch.rows, batch.label)

    return QueryGroup(
        lambda: start_query("landing", deduplicated, write_batch, settings),
        lambda: start_quarantine(validated, rejects, settings),
    )
