"""Jobs that generate labelled traffic. Output is deterministic for a given seed and input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendwatch.operators import ground_truth
from spendwatch.operators.evaluation import not_labelled_outlier
from spendwatch.plans.defaults import SEED, TRAFFIC_START
from spendwatch.plans.inputs import read_archived_events
from spendwatch.sources.datasets import Dataset


def draw_user_profiles(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Generate a random spending profile for every account in the ``customer`` table."""
    accounts = Dataset(spark, data_dir).table("customer")
    return ground_truth.generate_profiles(accounts, "c_custkey", seed)


def draw_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    per_profile: int = 100,
    start: datetime = TRAFFIC_START,
    seed: int = SEED,
) -> DataFrame:
    """Generate normal traffic from the stored profiles at 500 transactions per second."""
    profiles = Dataset(spark, data_dir).profiles()
    return ground_truth.generate_transactions(profiles, per_profile, start, seed)


def inject_outliers(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Return the archive's normal events, converting one per 30 seconds to a labelled outlier."""
    normal_events = read_archived_events(spark, data_dir).where(not_labelled_outlier())
    return ground_truth.plant_outliers(
        normal_events, Dataset(spark, data_dir).profiles(), seed
    )
