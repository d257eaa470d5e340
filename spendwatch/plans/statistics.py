"""Jobs that compute per-user spending statistics from archived transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwatch.operators.clipping import clipped_baselines
from spendwatch.operators.panes import window_statistics
from spendwatch.plans.inputs import read_archived_events
from spendwatch.settings import THRESHOLD, SlidingWindowSpec
from spendwatch.sources.datasets import Dataset


def sliding_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user count, mean, stddev and max over 5-minute windows with a 10-second slide."""
    return window_statistics(
        Dataset(spark, data_dir).transactions(), SlidingWindowSpec()
    )


def tumbling_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user statistics over 5-minute tumbling windows (1/30 as many rows as sliding)."""
    return window_statistics(
        Dataset(spark, data_dir).transactions(), SlidingWindowSpec.tumbling()
    )


def sigma_clipped_baselines(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute robust per-user baselines by iteratively removing outliers until none remain."""
    return clipped_baselines(read_archived_events(spark, data_dir), threshold)
