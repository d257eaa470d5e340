"""Restate anomaly flags from earlier loads when a new archive load arrives.

A late-arriving transaction can change the baseline of later transactions, and so raise, withdraw
or rescore their flags. Affected panes are identified from the pane summaries of the users in the
load; events are read only for panes in which a flag may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, date_from_unix_date, lit, when
from pyspark.sql.types import DateType, StructType

from spendwatch.functions import moments
from spendwatch.functions.clock import DAY, interval_index
from spendwatch.functions.scores import exceeds_with_margin
from spendwatch.operators.baselines import LatestWindow, with_baselines
from spendwatch.operators.panes import PANE_KEY, with_pane
from spendwatch.operators.scoring import score_against
from spendwatch.schemas import ANOMALIES, DOUBLE, TEXT, TIME, optional
from spendwatch.settings import WINDOW_SLIDE

FLAG_CHANGES = StructType(
    optional(
        load_date=DateType(),
        flag_change=TEXT,
        user_id=TEXT,
        event_time=TIME,
        amount=DOUBLE,
    )
    + optional(z_before=DOUBLE, z_after=DOUBLE)
)


def add_pane_and_load(events: DataFrame) -> DataFrame:
    """Add each event's ``pane`` and ``load`` (the epoch day on which it was received)."""
    return with_pane(events, WINDOW_SLIDE).withColumn(
        "load", interval_index("received_at", DAY)
    )


def summarize_by_load(events: DataFrame) -> DataFrame:
    """Return one summary per user, pane and load."""
    return events.groupBy(*PANE_KEY, "load").agg(*moments.summarize("amount"))


def find_affected_panes(
    summaries: DataFrame, load_day: int, threshold: float
) -> DataFrame:
    """Return panes whose flags a load may change, with their ``before`` and ``after`` baselines."""
    affected_users = (
        summaries.where(col("load") == load_day).select("user_id").distinct()
    )
    history = summaries.join(affected_users, "user_id", "left_semi")

    def compute_baselines_as_of(max_load_day: int, baseline_col: str) -> DataFrame:
        by_pane = history.where(col("load") <= max_load_day).groupBy(*PANE_KEY)
        panes = by_pane.agg(
            *moments.merge_summaries(), count_if(col("load") == load_day).alias("fresh")
        )
        return with_baselines(panes, {baseline_col: LatestWindow()}, tallies=["fresh"])

    def may_contain_outliers(baseline_col: str) -> Column:
        min_is_outlier, max_is_outlier = (
            exceeds_with_margin(score_against(baseline_col, value_col), threshold)
            for value_col in ("low", "high")
        )
        return min_is_outlier | max_is_outlier

    updated_panes = compute_baselines_as_of(load_day, "after").where(
        (col("fresh") > 0) | (col("after.fresh") > 0)
    )
    joined = updated_panes.join(
        compute_baselines_as_of(load_day - 1, "before").select(*PANE_KEY, "before"),
        PANE_KEY,
        "left",
    )
    return joined.where(
        may_contain_outliers("before") | may_contain_outliers("after")
    ).select(*PANE_KEY, "before", "after")


def compute_flag_changes(
    events: DataFrame, affected_panes: DataFrame, load_day: int, threshold: float
) -> DataFrame:
    """Return events flagged before or after the load, with ``flagged`` and ``flag_change``.

    Only events in the panes from `find_affected_panes` are scored.
    """
    is_new = col("load") == load_day
    scored = (
        events.where(col("load") <= load_day)
        .join(affected_panes, PANE_KEY)
        .withColumn("z_before", when(~is_new, score_against("before")))
        .withColumn("z_after", score_against("after"))
    )
    was_outlier, is_outlier = (
        exceeds_with_margin(col(score_col), threshold)
        for score_col in ("z_before", "z_after")
    )
    change_type = (
        when(is_new, "new")
        .when(~was_outlier, "raised")
        .when(~is_outlier, "withdrawn")
        .when(col("after.fresh") > 0, "rescored")
    )
    return scored.where(was_outlier | is_outlier).withColumns(
        {
            "load_date": date_from_unix_date(lit(load_day)),
            "flag_change": change_type,
            "flagged": is_outlier,
            "z_score": col("z_after"),
            "window_mean": col("after.mean"),
            "window_stddev": col("after.stddev"),
        }
    )


def apply_flag_changes(existing_flags: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace the existing flags of every restated pane. This operation is idempotent."""
    restated_panes = changes.select(*PANE_KEY).distinct()
    unchanged_flags = with_pane(existing_flags, WINDOW_SLIDE).join(
        restated_panes, PANE_KEY, "left_anti"
    )
    return unchanged_flags.select(*ANOMALIES.names).union(
        changes.where("flagged").select(*ANOMALIES.names)
    )
