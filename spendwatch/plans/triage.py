"""Jobs that summarize stored anomalies for analyst triage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spendwatch.operators import triage
from spendwatch.settings import SUMMARY_LOOKBACK, WINDOW_LENGTH
from spendwatch.sources.datasets import Dataset


def rolling_anomaly_summary(
    spark: SparkSession, data_dir: str, *, minutes: int = SUMMARY_LOOKBACK.default
) -> DataFrame:
    """Compute a rolling anomaly summary (one hour by default) at each minute of stored history."""
    return triage.compute_rolling_summary(Dataset(spark, data_dir).anomalies(), minutes)


def top_flagged_users(
    spark: SparkSession, data_dir: str, *, per_day: int = 10
) -> DataFrame:
    """Return the most frequently flagged users for each day."""
    return triage.rank_most_flagged_users(Dataset(spark, data_dir).anomalies(), per_day)


def anomaly_episodes(
    spark: SparkSession, data_dir: str, *, gap: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Sessionize each user's anomalies into episodes, so that each burst is reviewed only once."""
    return triage.sessionize_flags(Dataset(spark, data_dir).anomalies(), gap)


def anomaly_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up anomalies by date and location, with away-from-home and unusual-device counts."""
    dataset = Dataset(spark, data_dir)
    return triage.summarize_by_date_and_location(
        dataset.anomalies(), dataset.profiles()
    )
