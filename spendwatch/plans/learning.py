"""Jobs that train models on the archive, save them, and apply them."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendwatch.functions.clock import to_utc
from spendwatch.operators import classifier, profiles
from spendwatch.operators.evaluation import LABEL, not_labelled_outlier
from spendwatch.plans.defaults import HOLDOUT_START
from spendwatch.plans.inputs import read_archived_events
from spendwatch.schemas import TRANSACTION_KEY
from spendwatch.settings import THRESHOLD
from spendwatch.sources.datasets import Dataset
from spendwatch.sources.folders import ManagedFolder, resolve_job_folder, materialize
from spendwatch.sources.snapshots import write_snapshot


def _is_before(split: datetime) -> Column:
    return col("event_time") < lit(to_utc(split))


def fit_spending_profiles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and store each user's log-normal profile, and report drift from the existing profile."""
    fitted_profiles = profiles.fit_profiles(
        read_archived_events(spark, data_dir).where(not_labelled_outlier())
    )
    snapshot = write_snapshot(
        fitted_profiles,
        resolve_job_folder(spark, output, "profiles") / "fitted_profiles",
    )
    return profiles.add_profile_drift(snapshot, Dataset(spark, data_dir).profiles())


def learned_profile_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    split: datetime = HOLDOUT_START,
    threshold: float = THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Fit profiles on events before ``split``, without labels, and flag later outliers."""
    events = read_archived_events(spark, data_dir)
    folder = resolve_job_folder(spark, output, "profile-model")
    fitted_profiles = profiles.fit_scoring_model(events.where(_is_before(split)))
    model = write_snapshot(fitted_profiles, folder / "fits")
    return profiles.flag_against_model(
        events.where(~_is_before(split)), model, threshold
    ).select(*TRANSACTION_KEY, "model_scope", "fitted_mu", "fitted_sigma", "z_score")


def learned_outlier_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    split: datetime = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Train a classifier on labelled events before ``split``, save it, and score later events."""
    events = read_archived_events(spark, data_dir).select(
        *TRANSACTION_KEY, LABEL, "location"
    )
    features = materialize(classifier.with_features(events).drop("location"))
    model_folder = ManagedFolder(
        resolve_job_folder(spark, output, "classifier"), "model"
    )
    classifier.train(features.where(_is_before(split))).save(model_folder.path)
    model = PipelineModel.load(model_folder.path)
    return classifier.with_probability(features.where(~_is_before(split)), model)
