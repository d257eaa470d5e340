"""Shared schema definitions for all tables and messages."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def required(**columns: DataType) -> list[StructField]:
    """Build non-nullable fields from column names and types."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def optional(**columns: DataType) -> list[StructField]:
    """Build nullable fields from column names and types."""
    return [
        StructField(name, data_type, nullable=True)
        for name, data_type in columns.items()
    ]


# JSON payload of a topic message.
PAYLOAD = StructType(
    optional(
        user_id=TEXT,
        timestamp=TEXT,
        amount=DOUBLE,
        location=TEXT,
        device_id=TEXT,
        injected_anomaly=BOOLEAN,
    )
)

# A message's topic partition and offset. Null for messages published to a folder.
ADDRESS = optional(partition_id=LONG, msg_offset=LONG)

MESSAGES = StructType(
    optional(msg_key=BINARY, msg_value=BINARY) + ADDRESS + required(broker_time=TIME)
)

REJECTED_MESSAGES = StructType(MESSAGES.fields + required(reason=TEXT))

TRANSACTIONS = StructType(
    optional(
        user_id=TEXT,
        event_time=TIME,
        amount=DOUBLE,
        location=TEXT,
        device_id=TEXT,
        injected_anomaly=BOOLEAN,
    )
    + required(received_at=TIME)
)

WINDOW_METRICS = StructType(
    required(
        window_start=TIME,
        window_end=TIME,
        user_id=TEXT,
        event_count=LONG,
        mean_amount=DOUBLE,
    )
    + optional(stddev_amount=DOUBLE, max_amount=DOUBLE)
    + required(inserted_at=TIME)
)

ANOMALIES = StructType(
    required(
        event_time=TIME,
        user_id=TEXT,
        amount=DOUBLE,
        z_score=DOUBLE,
        window_mean=DOUBLE,
        window_stddev=DOUBLE,
    )
    + optional(location=TEXT, device_id=TEXT)
    + required(inserted_at=TIME)
)

# Maps each result table to its schema and the timestamp column used for partitioning and retention.
RESULT_TABLES = {
    "window_metrics": (WINDOW_METRICS, "window_start"),
    "anomalies": (ANOMALIES, "event_time"),
}

# Streaming outputs also record lineage: the source message, or the window's latest arrival time.
STREAMED_TRANSACTIONS = StructType(ADDRESS + TRANSACTIONS.fields)
STREAMED_ANOMALIES = StructType(ADDRESS + ANOMALIES.fields)
STREAMED_METRICS = StructType(WINDOW_METRICS.fields + optional(last_arrival=TIME))

LATE_EVENTS = StructType(
    required(user_id=TEXT, event_time=TIME, amount=DOUBLE, reason=TEXT)
)

BASELINES = StructType(
    required(user_id=TEXT, window_end=TIME, event_count=LONG, mean_amount=DOUBLE)
    + optional(stddev_amount=DOUBLE)
    + required(inserted_at=TIME)
)

USER_PROFILES = StructType(
    required(user_id=TEXT, mu=DOUBLE, sigma=DOUBLE, device_id=TEXT, home_location=TEXT)
)

READ_REQUESTS = StructType(
    required(request_id=LONG, requested_at=TIME, endpoint=TEXT)
    + optional(lookback_minutes=INT, user_id=TEXT, row_limit=INT)
)

# Columns exposed to readers: all stored columns except inserted_at.
METRIC_COLUMNS = WINDOW_METRICS.names[:-1]
ANOMALY_COLUMNS = ANOMALIES.names[:-1]
ADDRESS_COLUMNS = [field.name for field in ADDRESS]

# Transactions have no ID, so these columns serve as a composite key.
TRANSACTION_KEY = ["user_id", "event_time", "amount"]
WINDOW_KEY = ["window_start", "window_end", "user_id"]

# The partition column of stored tables.
DATE_COLUMN = "utc_date"
