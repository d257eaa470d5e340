"""Tests for topics. No broker is available, so calls to Spark's Kafka connector are mocked."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from spendwatch import schemas
from spendwatch.sources.topics import FolderTopic, KafkaTopic
from tests.builders import make_df, make_raw_message
from tests.compare import collect_rows

# Dummy broker address.
BOOTSTRAP_SERVERS = "broker.invalid:9092"


def make_single_message_df(spark):
    return make_df(
        spark,
        [make_raw_message(b"{}", 5, offset=7, partition=2, key=b"a")],
        schemas.MESSAGES,
    )


def test_kafka_stream_starts_at_latest_offsets_and_tolerates_data_loss(
    spark, monkeypatch
):
    records_df = make_single_message_df(spark).toDF(
        "key", "value", "partition", "offset", "timestamp"
    )
    calls = []

    def fake_load(_, **options):
        calls.append(options)
        return records_df

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    messages_df = KafkaTopic(
        spark, BOOTSTRAP_SERVERS, options={"minPartitions": "64"}
    ).stream()
    assert messages_df.columns == schemas.MESSAGES.names and collect_rows(
        messages_df
    ) == collect_rows(records_df)
    assert calls == [
        {
            "format": "kafka",
            "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
            "subscribe": "transactions",
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "minPartitions": "64",
        }
    ]


def test_kafka_publish_requires_acks_from_all_replicas(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: calls.append(options)
    )
    KafkaTopic(spark, BOOTSTRAP_SERVERS, "paid").publish(make_single_message_df(spark))
    (options,) = calls
    assert (
        options.items()
        >= {"format": "kafka", "topic": "paid", "kafka.acks": "all"}.items()
    )


def test_folder_topic_publish_is_idempotent_per_label(spark, folder):
    topic = FolderTopic(folder / "topic")
    assert topic.read().isEmpty()
    for label in ("history", "history", None, None):
        topic.publish(make_single_message_df(spark), label)
    assert topic.read().count() == 3
