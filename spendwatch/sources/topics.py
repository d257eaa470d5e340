"""Message topics backed by Kafka, or by files when no broker is available."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendwatch.schemas import MESSAGES
from spendwatch.sources.folders import Folder, ManagedFolder
from spendwatch.sources.tables import conform_to_schema

# Consumers start at the latest offset and skip offsets that the broker no longer retains.
# Producers wait for acks from all in-sync replicas and linger up to 10 ms to batch messages.
KAFKA_READ_OPTIONS = {"startingOffsets": "latest", "failOnDataLoss": "false"}
KAFKA_WRITE_OPTIONS = {"kafka.acks": "all", "kafka.linger.ms": "10"}

_KAFKA_COLUMN_MAPPING = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "partition_id",
    "offset": "msg_offset",
    "timestamp": "broker_time",
}


class Topic(Protocol):
    """A source and sink for rows with the `MESSAGES` schema."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of incoming messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""


@dataclass(frozen=True)
class KafkaTopic:
    """Requires Spark's Kafka connector on the classpath. ``options`` override the defaults."""

    spark: SparkSession
    servers: str
    name: str = "transactions"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def stream(self) -> DataFrame:
        # Messages are keyed by user, so a partition with a hot key must be split across tasks.
        tasks = str(self.spark.sparkContext.defaultParallelism)
        options = self._options(
            dict(KAFKA_READ_OPTIONS, subscribe=self.name, minPartitions=tasks)
        )
        records = self.spark.readStream.load(format="kafka", **options)
        return conform_to_schema(
            records.withColumnsRenamed(_KAFKA_COLUMN_MAPPING), MESSAGES
        )

    def publish(self, messages: DataFrame) -> None:
        options = self._options(dict(KAFKA_WRITE_OPTIONS, topic=self.name))
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.save(format="kafka", mode="append", **options)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each batch is published atomically as a new subfolder.

    With a custom ``schema``, it can also pass decoded rows between queries.
    """

    folder: Folder
    schema: StructType = MESSAGES

    def stream(self) -> DataFrame:
        self.folder.create()
        reader = self.folder.spark.readStream.schema(self.schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        self.folder.create()
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish a batch of messages. Republishing an existing ``batch_id`` is a no-op."""
        batch_dir = self.folder / (batch_id or uuid.uuid4().hex)
        if not batch_dir.exists():
            temp_dir = ManagedFolder(self.folder, "_draft")
            temp_dir.write_rows(conform_to_schema(messages, self.schema))
            temp_dir.move_to(batch_dir)
