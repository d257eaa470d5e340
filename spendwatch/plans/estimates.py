"""Jobs that compute approximate aggregates from fixed-size sketches with a small, known error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendwatch.functions.clock import HOUR
from spendwatch.operators import sketches
from spendwatch.plans.inputs import read_archived_events, compute_closed_window_scores
from spendwatch.settings import RETENTION
from spendwatch.sources.datasets import Dataset
from spendwatch.sources.folders import resolve_job_folder
from spendwatch.sources.tables import write_by_date


def approx_flagged_users(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct flagged users per day and week from stored daily sketches.

    The sketches remain available after the source rows expire.
    """
    daily_sketches = sketches.build_daily_user_sketches(
        Dataset(spark, data_dir).anomalies()
    )
    folder = resolve_job_folder(spark, output, "sketches") / "flagged_users"
    stored_sketches = write_by_date(daily_sketches, folder, "day_start")
    return sketches.estimate_flagged_users(stored_sketches, RETENTION.days)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's p50, p95 and p99 amounts as a spending summary robust to outliers."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return sketches.estimate_amount_quantiles(
        read_archived_events(spark, data_dir), quantiles
    )


def approx_alert_thresholds(
    spark: SparkSession, data_dir: str, *, rates: Sequence[float] = (0.05, 0.01, 0.001)
) -> DataFrame:
    """Estimate the threshold for each target alert rate among scored events. Needs no labels."""
    return sketches.estimate_alert_thresholds(
        compute_closed_window_scores(spark, data_dir), rates
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, *, share: float = 0.015
) -> DataFrame:
    """Find hourly heavy hitters: users whose share of traffic causes partition skew.

    The default ``share`` is midway between 2% (always reported) and 1% (never reported).
    """
    archive = Dataset(spark, data_dir).transactions()
    return sketches.find_heavy_users_by_period(
        archive, "received_at", HOUR, share
    ).withColumnsRenamed({"period_start": "hour_start", "period_total": "hour_total"})
