"""Encode and decode transactions as topic messages, in batch or streaming, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from spendwatch.functions.clock import parse_iso
from spendwatch.functions.payloads import parse_payload, payload_json
from spendwatch.operators.columns import with_column_evaluated_once
from spendwatch.operators.validation import filter_accepted, rejection_reason


def decode(messages: DataFrame) -> DataFrame:
    """Parse ``msg_value`` into typed transaction columns. Invalid messages never raise an error.

    Missing or wrongly typed fields are null. ``reason`` is null for a valid event; otherwise it is
    the first match among ``empty``, ``malformed``, ``no_user``, ``bad_time`` and
    ``bad_amount``.
    """
    fields = col("_fields")
    parsed = with_column_evaluated_once(
        messages, "_fields", parse_payload(col("msg_value"))
    )
    parsed = with_column_evaluated_once(
        parsed, "event_time", parse_iso(fields["timestamp"])
    )
    reason = (
        when(payload_bytes() == 0, "empty")
        .when(fields.isNull(), "malformed")
        .otherwise(rejection_reason())
    )
    return (
        parsed.select("*", "_fields.*")
        .withColumnRenamed("timestamp", "timestamp_text")
        .withColumn("reason", reason)
        .drop("_fields")
    )


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length("msg_value"), lit(0)).cast("long")


def decoded_events(decoded: DataFrame) -> DataFrame:
    """Filter decoded messages to valid events and drop the raw message columns."""
    return filter_accepted(decoded).drop("msg_key", "msg_value", "timestamp_text")


def message_events(messages: DataFrame) -> DataFrame:
    """Decode messages and keep the valid events."""
    return decoded_events(decode(messages))


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Keep the raw bytes only for rejected messages, so that a cached batch stays small."""
    is_rejected = col("reason").isNotNull()
    raw_columns = {
        name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")
    }
    return decoded.withColumns(raw_columns).drop("timestamp_text")


def encode(events: DataFrame) -> DataFrame:
    """Serialize each event as a UTF-8 JSON message, keyed by user and timestamped by event time."""
    return events.select(
        col("user_id").cast("binary").alias("msg_key"),
        payload_json().cast("binary").alias("msg_value"),
        lit(None).cast("long").alias("partition_id"),
        lit(None).cast("long").alias("msg_offset"),
        col("event_time").alias("broker_time"),
    )
