"""Jobs that audit the topic and result tables, and support capacity planning for the processor."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendwatch.functions.clock import HOUR, MINUTE
from spendwatch.operators import audits
from spendwatch.plans.defaults import NOW
from spendwatch.plans.inputs import read_archived_events, read_topic_events
from spendwatch.schemas import RESULT_TABLES
from spendwatch.settings import RETENTION, TRIGGER_INTERVAL, WINDOW_LENGTH
from spendwatch.sources.datasets import Dataset


def revision_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily growth of the metrics log caused by revisions, replayed writes and state loss."""
    return audits.audit_revisions(Dataset(spark, data_dir).metrics())


def result_table_health(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    max_silence: timedelta = WINDOW_LENGTH,
    keep: timedelta = RETENTION,
) -> DataFrame:
    """Report each result table's freshness and the number of rows past the retention period."""
    dataset = Dataset(spark, data_dir)
    reports = []
    for table_name, (_, time_col) in RESULT_TABLES.items():
        health = audits.table_health(
            dataset.results(table_name), time_col, now, max_silence, keep
        )
        reports.append(health.select(lit(table_name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency from an outlier's event time to its first stored flag."""
    latency_thresholds = {
        "within_trigger": TRIGGER_INTERVAL,
        "within_minute": MINUTE,
        "within_hour": HOUR,
    }
    return audits.flag_delays(Dataset(spark, data_dir).anomalies(), latency_thresholds)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load, key skew and missing offsets, which the processor silently skips."""
    return audits.audit_partitions(Dataset(spark, data_dir).messages())


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: Sequence[int] = (0, 10, 30, 60, 120, 300, 600),
) -> DataFrame:
    """Count the archived events that each watermark delay would have dropped from their windows."""
    return audits.late_events_by_delay(
        read_archived_events(spark, data_dir), "received_at", seconds
    )


def trigger_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and metric rows for each ten-second trigger of the recorded topic."""
    return audits.load_by_trigger(read_topic_events(spark, data_dir), "broker_time")
