"""Score events against baselines taken from the stored metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from spendwatch.functions.clock import MINUTE, interval_index, gap_exceeds
from spendwatch.functions.scores import exceeds, z_score
from spendwatch.operators.ordered import OrderedScan
from spendwatch.operators.revisions import baseline_sort_key
from spendwatch.operators.scoring import with_z_score
from spendwatch.operators.skew import join_by_user
from spendwatch.settings import THRESHOLD


def _as_lookup(baselines: DataFrame) -> DataFrame:
    return baselines.select(
        "user_id",
        "window_end",
        col("mean_amount").alias("window_mean"),
        col("stddev_amount").alias("window_stddev"),
    )


def score_against_stored(
    events: DataFrame,
    baselines: DataFrame,
    threshold: float = THRESHOLD,
    *,
    how: str = "inner",
    heavy: Sequence | None = None,
) -> DataFrame:
    """Join each user's single baseline, regardless of its age, and add ``z_score`` and ``flagged``.

    Events of users without a baseline are dropped unless ``how`` is ``"left"``.
    """
    scored = with_z_score(join_by_user(events, _as_lookup(baselines), how, heavy))
    return scored.withColumn("flagged", exceeds(col("z_score"), threshold))


def flag_against_stored(
    events: DataFrame,
    baselines: DataFrame,
    threshold: float = THRESHOLD,
    *,
    max_age: timedelta | None = None,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Score each event against all of its user's baselines and return one flag per outlier pair.

    Zero-variance baselines cannot produce flags and are filtered out before the join. Duplicate
    baselines are scored once, and their flags are replicated afterwards. If ``max_age`` is set,
    baselines whose window ended more than ``max_age`` before the event are ignored.
    """
    lookup = _as_lookup(baselines).where(col("window_stddev") > 0)
    distinct_baselines = lookup.groupBy(*lookup.columns).agg(
        count("*").alias("_copies")
    )
    scored = with_z_score(join_by_user(events, distinct_baselines, "inner", heavy))
    flags = scored.where(exceeds(col("z_score"), threshold))
    if max_age is not None:
        flags = flags.where(~gap_exceeds("window_end", "event_time", max_age))
    replicated_flags = flags.withColumn("_copies", explode(sequence(lit(1), "_copies")))
    return replicated_flags.drop("_copies", "window_end")


def compute_baseline_coverage(
    events: DataFrame,
    baselines: DataFrame,
    max_age: timedelta,
    threshold: float = THRESHOLD,
    *,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Count events, users and flags by baseline status: missing, stale, flat or usable."""
    status = (
        when(col("window_end").isNull(), "missing")
        .when(gap_exceeds("window_end", "event_time", max_age), "stale")
        .when(col("window_stddev") > 0, "usable")
        .otherwise("flat")
    )
    scored = score_against_stored(events, baselines, threshold, how="left", heavy=heavy)
    return scored.groupBy(status.alias("status")).agg(
        count("*").alias("event_count"),
        count_distinct("user_id").alias("user_count"),
        count_if("flagged").alias("flagged_count"),
    )


def rescore(
    anomalies: DataFrame, metrics_log: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Rescore each stored flag against the baseline that was current when it was written.

    Adds ``baseline_window_end``, ``new_z_score`` and ``verdict``. This is an as-of join. Instead of
    joining flags to revisions directly, both are unioned into one timeline of writes per user, on
    which the current baseline is a running maximum.
    """
    write_key = ["user_id", "inserted_at"]
    timeline = (
        metrics_log.select(*write_key, baseline_sort_key().alias("written"))
        .unionByName(anomalies.select(*write_key), allowMissingColumns=True)
        .groupBy(*write_key)
        .agg(F.max("written").alias("written"))
    )
    write_time_scan = OrderedScan(
        ["user_id"], col("inserted_at"), interval_index("inserted_at", MINUTE)
    )
    as_of_baselines = write_time_scan.maxima(
        timeline, {"current": col("written")}
    ).drop("written")

    baseline = col("current")
    score = z_score(col("amount"), baseline["mean_amount"], baseline["stddev_amount"])
    verdict = (
        when(baseline.isNull(), "no_baseline")
        .when(exceeds(score, threshold), "confirmed")
        .otherwise("cleared")
    )
    return anomalies.join(as_of_baselines, write_key, "left").select(
        *anomalies.columns,
        baseline["window_end"].alias("baseline_window_end"),
        score.alias("new_z_score"),
        verdict.alias("verdict"),
    )
