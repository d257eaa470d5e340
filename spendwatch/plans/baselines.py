"""Jobs that read baselines from the stored metrics log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendwatch.operators import stored_scoring
from spendwatch.operators.revisions import current_baselines, newest_window_rows
from spendwatch.plans.inputs import find_heavy_topic_users, read_topic_events
from spendwatch.schemas import ADDRESS_COLUMNS, TRANSACTION_KEY
from spendwatch.settings import THRESHOLD
from spendwatch.sources.datasets import Dataset


def newest_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's baseline candidates: all stored revisions of their latest window."""
    return newest_window_rows(Dataset(spark, data_dir).metrics()).select(
        "user_id",
        col("window_end").alias("latest_window_end"),
        "event_count",
        "mean_amount",
        "stddev_amount",
    )


def snapshot_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one score per new event whose user has a stored baseline, flagged or not."""
    scored = stored_scoring.score_against_stored(
        read_topic_events(spark, data_dir),
        current_baselines(Dataset(spark, data_dir).metrics()),
        threshold,
        heavy=find_heavy_topic_users(spark, data_dir),
    )
    return scored.select(
        *ADDRESS_COLUMNS,
        *TRANSACTION_KEY,
        "window_mean",
        "window_stddev",
        "z_score",
        "flagged",
    )


def baseline_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age: timedelta = timedelta(days=1),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Count new events by baseline status: missing, stale, flat or usable.

    Flags counted in the ``stale`` row would be suppressed by an age limit of ``max_age``.
    """
    return stored_scoring.compute_baseline_coverage(
        read_topic_events(spark, data_dir),
        current_baselines(Dataset(spark, data_dir).metrics()),
        max_age,
        threshold,
        heavy=find_heavy_topic_users(spark, data_dir),
    )


def rescore_stored_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Rescore each stored anomaly against the baseline as of its insertion time."""
    dataset = Dataset(spark, data_dir)
    return stored_scoring.rescore(
        dataset.anomalies(), dataset.metrics(), threshold
    ).select(
        *TRANSACTION_KEY,
        "inserted_at",
        "z_score",
        "baseline_window_end",
        "new_z_score",
        "verdict",
    )
