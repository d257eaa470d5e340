"""Score events against baselines computed from the same events."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, log, when

from spendwatch.functions.scores import exceeds_with_margin, z_score
from spendwatch.operators.baselines import (
    ClosedWindow,
    LatestWindow,
    CurrentPane,
    BaselinePolicy,
    common_slide,
    with_baselines,
)
from spendwatch.operators.columns import with_column_evaluated_once
from spendwatch.operators.panes import PANE_KEY, pane_summaries, with_pane
from spendwatch.schemas import TRANSACTION_KEY
from spendwatch.settings import AMOUNT_LIMIT, THRESHOLD

_EXTREMES = ("low", "high")


def score_against(baseline_col: str, amount_col: str = "amount") -> Column:
    """Return the z-score of an amount column against a baseline struct column."""
    return z_score(
        col(amount_col), col(baseline_col)["mean"], col(baseline_col)["stddev"]
    )


def with_z_score(df: DataFrame) -> DataFrame:
    """Add ``z_score``, computed from ``amount``, ``window_mean`` and ``window_stddev``."""
    score = z_score(col("amount"), col("window_mean"), col("window_stddev"))
    return df.withColumn("z_score", score)


def attach_baselines(
    events: DataFrame, policies: Mapping[str, BaselinePolicy]
) -> DataFrame:
    """Add one baseline column per named policy; null where the event has no baseline.

    Events are aggregated once and joined once, regardless of the number of policies. The join key
    is user *and pane*, which reduces skew by splitting a high-volume user's rows by time.
    """
    slide = common_slide(policies)
    baselines = with_baselines(pane_summaries(events, slide), policies).select(
        *PANE_KEY, *policies
    )
    return with_pane(events, slide).join(baselines, PANE_KEY, "left").drop("pane")


def score_events(
    events: DataFrame, policies: Mapping[str, BaselinePolicy]
) -> DataFrame:
    """Add one z-score column per named policy; null where the event has no baseline."""
    score_cols = [score_against(name).alias(name) for name in policies]
    return attach_baselines(events, policies).select(*events.columns, *score_cols)


def find_baselines_with_outliers(
    summaries: DataFrame, keys: list[str], threshold: float
) -> DataFrame:
    """Return the keys and baseline statistics of summaries whose min or max amount is an outlier.

    No other summary can contain an outlier, so only this small subset is joined back to the events.
    """
    is_low_outlier, is_high_outlier = (
        exceeds_with_margin(score_against("baseline", name), threshold)
        for name in _EXTREMES
    )
    return (
        with_column_evaluated_once(summaries, "baseline", col("baseline"))
        .where(is_low_outlier | is_high_outlier)
        .select(
            *keys,
            col("baseline.mean").alias("window_mean"),
            col("baseline.stddev").alias("window_stddev"),
        )
    )


def filter_outliers(
    events: DataFrame, baselines: DataFrame, join_keys: list[str], threshold: float
) -> DataFrame:
    """Join events to their baselines on ``join_keys`` and return the outliers.

    Unmatched events are filtered out anyway, but a left join ensures that Spark can broadcast only
    the baselines, never the events.
    """
    scored = with_z_score(events.join(baselines, join_keys, "left"))
    return scored.where(exceeds_with_margin(col("z_score"), threshold))


def flag_against_panes(
    events: DataFrame,
    panes: DataFrame,
    policy: BaselinePolicy,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Like `flag_outliers`, but use precomputed pane summaries, which must cover the events."""
    outlier_baselines = find_baselines_with_outliers(
        with_baselines(panes, {"baseline": policy}), PANE_KEY, threshold
    )
    events_with_pane = with_pane(events, policy.slide)
    return filter_outliers(
        events_with_pane, outlier_baselines, PANE_KEY, threshold
    ).drop("pane")


def score_against_panes(
    events: DataFrame, panes: DataFrame, policy: BaselinePolicy
) -> DataFrame:
    """Add ``z_score`` from precomputed pane summaries; null where the event has no baseline."""
    baselines = with_baselines(panes, {"baseline": policy}).select(
        *PANE_KEY, "baseline"
    )
    joined = with_pane(events, policy.slide).join(baselines, PANE_KEY, "left")
    return joined.select(*events.columns, score_against("baseline").alias("z_score"))


def flag_outliers(
    events: DataFrame,
    policy: BaselinePolicy = LatestWindow(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the outlier events, with ``z_score``, ``window_mean`` and ``window_stddev``."""
    return flag_against_panes(
        events, pane_summaries(events, policy.slide), policy, threshold
    )


def flag_log_outliers(
    events: DataFrame, policy: BaselinePolicy, threshold: float = THRESHOLD
) -> DataFrame:
    """Run `flag_outliers` on log-transformed positive amounts, so that scores reflect ratios.

    Adds ``z_score`` and ``usual_amount``, the baseline's geometric mean.
    """
    log_transformed = events.where(col("amount") > 0).withColumns(
        {"_paid": col("amount"), "amount": log("amount")}
    )
    flags = flag_outliers(log_transformed, policy, threshold).withColumn(
        "amount", col("_paid")
    )
    return flags.select(
        *events.columns, "z_score", exp("window_mean").alias("usual_amount")
    )


def exceeds_limit(limit: float = AMOUNT_LIMIT) -> Column:
    """Return whether the amount exceeds a fixed limit, regardless of the user's history."""
    return col("amount") > limit


def find_order_sensitive_flags(
    events: DataFrame, slide: timedelta, threshold: float
) -> DataFrame:
    """Return events flagged when scored before their pane's metrics are written, after, or both."""
    scored = score_events(
        events, {"z_before": LatestWindow(slide), "z_after": CurrentPane(slide)}
    )
    flagged_before, flagged_after = (
        exceeds_with_margin(col(z), threshold) for z in ("z_before", "z_after")
    )
    flagged_when = (
        when(flagged_before & flagged_after, "both")
        .when(flagged_before, "before")
        .otherwise("after")
    )
    return scored.where(flagged_before | flagged_after).select(
        *TRANSACTION_KEY, "z_before", "z_after", flagged_when.alias("flagged_when")
    )


def find_policy_disagreements(
    events: DataFrame, closed_policy: ClosedWindow, threshold: float
) -> DataFrame:
    """Events that just one of the newest-window and the closed-window policy flags."""
    scored = score_events(
        events,
        {"z_newest": LatestWindow(closed_policy.slide), "z_closed": closed_policy},
    )
    flagged_by_latest, flagged_by_closed = (
        exceeds_with_margin(col(z), threshold) for z in ("z_newest", "z_closed")
    )
    flagged_by = when(flagged_by_latest, "newest_window").otherwise("closed_window")
    return scored.where(flagged_by_latest != flagged_by_closed).select(
        *TRANSACTION_KEY, "z_newest", "z_closed", flagged_by.alias("flagged_by")
    )
