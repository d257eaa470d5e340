"""Jobs that convert transactions to and from topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from spendwatch import schemas
from spendwatch.operators.differences import diff_row_counts, added_rows
from spendwatch.operators.drift import field_usage
from spendwatch.operators.messages import encode, payload_bytes, drop_accepted_payloads
from spendwatch.operators.validation import (
    filter_accepted,
    filter_valid_events,
    filter_invalid_transactions,
    filter_rejected,
)
from spendwatch.plans.inputs import read_decoded_topic
from spendwatch.session import ensure_parallelism
from spendwatch.sources.datasets import Dataset
from spendwatch.sources.folders import (
    resolve_job_folder,
    materialize,
    write_concurrently,
)
from spendwatch.sources.tables import DatedTable, write_by_date
from spendwatch.sources.topics import FolderTopic


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic message into typed columns, with nulls for missing or invalid fields."""
    return read_decoded_topic(spark, data_dir).select(
        *schemas.ADDRESS_COLUMNS,
        "user_id",
        "timestamp_text",
        "amount",
        "location",
        "device_id",
        "injected_anomaly",
        "event_time",
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and types to show what decoding ignores, coerces or drops."""
    return field_usage(ensure_parallelism(Dataset(spark, data_dir).messages()))


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split the topic into ``transactions`` and ``rejects`` tables and return the rejects."""
    folder = resolve_job_folder(spark, output, "quarantine")
    transactions_table = DatedTable(
        folder / "transactions", schemas.TRANSACTIONS, "event_time"
    )
    rejects_table = DatedTable(
        folder / "rejects", schemas.REJECTED_MESSAGES, "broker_time"
    )
    decoded = materialize(drop_accepted_payloads(read_decoded_topic(spark, data_dir)))
    accepted = filter_accepted(decoded).withColumnRenamed("broker_time", "received_at")
    write_concurrently(
        spark,
        lambda: transactions_table.write(
            accepted, covering=decoded.select("event_time")
        ),
        lambda: rejects_table.write(
            filter_rejected(decoded), covering=decoded.select("broker_time")
        ),
    )
    return rejects_table.read().select(
        *schemas.ADDRESS_COLUMNS, "reason", payload_bytes().alias("payload_bytes")
    )


def publish_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish valid archived events to a folder-backed topic and quarantine invalid rows.

    Reruns publish only the events missing from the topic, preserving duplicates in the archive.
    Returns all published messages as text, with their decoded timestamp and amount.
    """
    folder = resolve_job_folder(spark, output, "publish")
    archive = Dataset(spark, data_dir).transactions()
    topic = FolderTopic(folder / "topic")
    messages, arrival_times = encode(
        ensure_parallelism(filter_valid_events(archive))
    ), archive.select("received_at")
    if topic.folder.names():
        messages = added_rows(diff_row_counts(messages, topic.read()))
    write_concurrently(
        spark,
        lambda: topic.publish(messages),
        lambda: write_by_date(
            filter_invalid_transactions(archive),
            folder / "unpublished",
            "received_at",
            arrival_times,
        ),
    )
    payload_json = col("msg_value").cast("string")
    payload = from_json(payload_json, "timestamp string, amount double")
    return topic.read().select(
        col("msg_key").cast("string"),
        inline(array(payload)).alias("timestamp_text", "amount"),
        payload_json.alias("msg_value"),
    )
