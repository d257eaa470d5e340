"""Jobs that evaluate and tune the detector on the archive's labelled transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendwatch.operators import evaluation
from spendwatch.operators.baselines import ClosedWindow, LatestWindow
from spendwatch.operators.scoring import flag_outliers
from spendwatch.plans.defaults import HOLDOUT_START
from spendwatch.plans.inputs import read_archived_events, compute_closed_window_scores
from spendwatch.schemas import ANOMALIES
from spendwatch.settings import AMOUNT_LIMIT, THRESHOLD, WINDOW_SLIDE
from spendwatch.sources.datasets import Dataset
from spendwatch.sources.folders import resolve_job_folder
from spendwatch.sources.tables import DatedTable, add_inserted_at


def detector_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Store the live detector's flags without labels, then evaluate them against the labels."""
    events = read_archived_events(spark, data_dir)
    folder = resolve_job_folder(spark, output, "evaluation")
    anomalies_table = DatedTable(folder / "anomalies", ANOMALIES, "event_time")
    outliers = flag_outliers(events.drop(evaluation.LABEL), LatestWindow(), threshold)
    anomalies_table.write(
        add_inserted_at(outliers), covering=events.select("event_time")
    )
    return evaluation.evaluate_flags(events, anomalies_table.read())


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = (2.0, 2.5, 3.0, 4.0, 5.0, 7.5, 10.0, 20.0, 50.0),
) -> DataFrame:
    """Compute precision and recall for the five-minute detector at each threshold."""
    return evaluation.evaluate_by_threshold(
        compute_closed_window_scores(spark, data_dir), thresholds
    )


def detector_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = THRESHOLD,
    limit: float = AMOUNT_LIMIT,
) -> DataFrame:
    """Precision and recall of the newest-window, sliding, tumbling and fixed-amount detectors."""
    policies = {
        "newest_window": LatestWindow(),
        "closed_window": ClosedWindow(),
        "tumbling_window": ClosedWindow.tumbling(),
    }
    return evaluation.evaluate_by_detector(
        read_archived_events(spark, data_dir), policies, threshold, limit
    )


def window_length_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: Sequence[int] = (10, 60, 300, 900, 3600),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute precision and recall per window length, to choose how much history to keep."""
    events = read_archived_events(spark, data_dir)
    return evaluation.evaluate_by_window_length(
        events, seconds, WINDOW_SLIDE, threshold
    )


def baseline_size_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = (2, 3, 5, 10, 20, 50),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute precision and recall for each minimum baseline sample size.

    The standard deviation of two or three amounts is often tiny by chance, causing false positives.
    """
    events = read_archived_events(spark, data_dir)
    return evaluation.evaluate_by_baseline_size(
        events, ClosedWindow(), sizes, threshold
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, *, decimals: int = 3
) -> DataFrame:
    """Compute precision, recall and false positive rate at each distinct score threshold."""
    return evaluation.threshold_curve(
        compute_closed_window_scores(spark, data_dir), decimals
    )


def missed_outlier_causes(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the five-minute detector's false negatives with the cause of each."""
    return evaluation.missed_outliers(
        read_archived_events(spark, data_dir), ClosedWindow(), threshold
    )


def evaluation_by_spending_level(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = THRESHOLD,
    limit: float = AMOUNT_LIMIT,
) -> DataFrame:
    """Compare per-user scoring with a fixed amount limit at each spending level."""
    events = read_archived_events(spark, data_dir)
    profiles = Dataset(spark, data_dir).profiles()
    policies = {"closed_window": ClosedWindow()}
    return evaluation.evaluate_by_spending_level(
        events, profiles, policies, threshold, limit
    )


def tuned_threshold_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    split: datetime = HOLDOUT_START,
    lowest: int = 2,
    highest: int = 200,
) -> DataFrame:
    """Tune an integer threshold on events before ``split`` and test it against the default."""
    scored = compute_closed_window_scores(spark, data_dir)
    candidates = range(lowest, highest + 1)
    return evaluation.tune_threshold(scored, split, candidates, int(THRESHOLD))
