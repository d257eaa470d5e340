"""Validate transactions and assign a rejection reason to invalid rows.

An *event* is a transaction with a user ID, a timestamp and a finite amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType, TimestampNTZType

from spendwatch.functions.clock import from_timestamp_ntz
from spendwatch.functions.scores import is_finite


def as_transactions(df: DataFrame, *, key: str, time: str, value: str) -> DataFrame:
    """Map any table's key, time and value columns to the columns that the detector expects.

    Timestamps without a time zone are interpreted as UTC. All other columns are preserved.
    """
    is_ntz = isinstance(df.schema[time].dataType, TimestampNTZType)
    return df.withColumns(
        {
            "user_id": col(key),
            "event_time": from_timestamp_ntz(col(time)) if is_ntz else col(time),
            "amount": col(value).cast("double"),
        }
    )


def filter_valid_events(transactions: DataFrame) -> DataFrame:
    """Return the transactions that can be scored. All three predicates are pushed down to the scan."""
    return transactions.where(
        col("user_id").isNotNull()
        & col("event_time").isNotNull()
        & is_finite(col("amount"))
    )


def rejection_reason() -> Column:
    """Return the reason for the row's first failed check, or null if it is a valid event."""
    amount = col("amount")
    return (
        when(col("user_id").isNull(), "no_user")
        .when(col("event_time").isNull(), "bad_time")
        .when(amount.isNull() | ~is_finite(amount), "bad_amount")
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a rejection ``reason``, dropping that column."""
    return df.where(col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return df.where(col("reason").isNotNull())


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on rows that match ``condition`` and are not already rejected."""
    return df.withColumn("reason", coalesce("reason", when(condition, reason)))


def filter_invalid_transactions(transactions: DataFrame) -> DataFrame:
    """Return the transactions that `filter_valid_events` drops, each with its ``reason``."""
    return filter_rejected(transactions.withColumn("reason", rejection_reason()))


def check_required(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``reason`` naming the first non-nullable ``schema`` column that is null in each row."""
    null_checks = [
        when(col(f.name).isNull(), f"missing_{f.name}")
        for f in schema
        if not f.nullable
    ]
    return df.withColumn("reason", coalesce(*null_checks, lit(None).cast("string")))
