"""Jobs that flag outliers in the archive, one per baseline policy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spendwatch.functions.clock import to_timestamp_ntz
from spendwatch.operators import scoring
from spendwatch.operators.baselines import ClosedWindow, LatestWindow
from spendwatch.operators.self_cleaning import flag_with_clean_baselines
from spendwatch.operators.trailing import flag_trailing_outliers
from spendwatch.operators.validation import as_transactions, filter_valid_events
from spendwatch.plans.inputs import read_archived_events
from spendwatch.schemas import ANOMALY_COLUMNS, TRANSACTION_KEY
from spendwatch.settings import AMOUNT_LIMIT, THRESHOLD, WINDOW_SLIDE
from spendwatch.sources.datasets import Dataset


def anomalies_newest_window(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag outliers against the user's last active ten-second pane, as the live detector does."""
    anomalies = scoring.flag_outliers(
        read_archived_events(spark, data_dir), LatestWindow(), threshold
    )
    return anomalies.select(*ANOMALY_COLUMNS)


def anomalies_closed_window(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag outliers against the user's last complete five-minute sliding window."""
    anomalies = scoring.flag_outliers(
        read_archived_events(spark, data_dir), ClosedWindow(), threshold
    )
    return anomalies.select(*ANOMALY_COLUMNS)


def anomalies_tumbling_window(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag outliers against the user's previous five-minute tumbling window."""
    policy = ClosedWindow.tumbling()
    anomalies = scoring.flag_outliers(
        read_archived_events(spark, data_dir), policy, threshold
    )
    return anomalies.select(*ANOMALY_COLUMNS)


def anomalies_trailing_window(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag outliers against the exact five-minute window preceding each transaction."""
    anomalies = flag_trailing_outliers(
        read_archived_events(spark, data_dir), threshold=threshold
    )
    return anomalies.select(*ANOMALY_COLUMNS, "baseline_count")


def self_cleaning_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag outliers against five-minute windows that exclude earlier outliers."""
    anomalies = flag_with_clean_baselines(
        read_archived_events(spark, data_dir), threshold=threshold
    )
    return anomalies.select(*ANOMALY_COLUMNS)


def anomalies_log_scale(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag outliers on a log scale against the user's last five minutes of spending.

    Amounts are log-normal, so this is equally sensitive to tiny test charges and very large ones.
    """
    anomalies = scoring.flag_log_outliers(
        read_archived_events(spark, data_dir), ClosedWindow(), threshold
    )
    return anomalies.select(
        *TRANSACTION_KEY, "z_score", "usual_amount", "location", "device_id"
    )


def anomalies_fixed_amount(
    spark: SparkSession, data_dir: str, *, limit: float = AMOUNT_LIMIT
) -> DataFrame:
    """Flag transactions above a global amount limit, as a benchmark for per-user scoring."""
    anomalies = read_archived_events(spark, data_dir).where(
        scoring.exceeds_limit(limit)
    )
    return anomalies.select("event_time", "user_id", "amount", "location", "device_id")


def anomalies_on_events(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "events",
    row_id: str = "event_id",
    key: str = "user_id",
    time: str = "ts",
    value: str = "value",
    interval: timedelta = timedelta(hours=12),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The newest-window detector on any table. Sparse data needs a wider ``interval``."""
    transactions = as_transactions(
        Dataset(spark, data_dir).table(table), key=key, time=time, value=value
    )
    return scoring.flag_outliers(
        filter_valid_events(transactions), LatestWindow(interval), threshold
    ).select(
        row_id,
        key,
        to_timestamp_ntz("event_time").alias(time),
        "amount",
        "z_score",
        "window_mean",
        "window_stddev",
    )


def race_sensitive_flags(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Compare the flags from scoring a batch before and after its metrics are written."""
    return scoring.find_order_sensitive_flags(
        read_archived_events(spark, data_dir), WINDOW_SLIDE, threshold
    )


def baseline_policy_disagreements(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return transactions flagged by only one of the ten-second and five-minute baselines."""
    return scoring.find_policy_disagreements(
        read_archived_events(spark, data_dir), ClosedWindow(), threshold
    )
