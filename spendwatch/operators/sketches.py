"""Approximate aggregates from mergeable sketches. Each takes one pass with map-side combining."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from spendwatch.functions.clock import DAY, floor_time, utc_date
from spendwatch.operators.skew import HEAVY_SHARE_DENOMINATOR, approx_top_users
from spendwatch.schemas import DATE_COLUMN

# 2^14 HyperLogLog registers: about 16 kB per date, with a standard error of 0.8%.
_USER_SKETCH_BITS = 14

# A quantile's rank error is at most the number of values divided by the accuracy.
_AMOUNT_ACCURACY = 1_000
_SCORE_ACCURACY = 20_000


def build_daily_user_sketches(anomalies: DataFrame) -> DataFrame:
    """Return the flag count and a HyperLogLog sketch of the flagged ``users`` for each date."""
    # Hash the IDs first, because the sketch ignores empty strings.
    return anomalies.groupBy(floor_time("event_time", DAY).alias("day_start")).agg(
        count("*").alias("anomaly_count"),
        hll_sketch_agg(xxhash64("user_id"), _USER_SKETCH_BITS).alias("users"),
    )


def estimate_flagged_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct users for each sketched date and the ``window_days`` ending on that date."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add(utc_date("day_start"), "age").alias(DATE_COLUMN))
        .agg(
            F.max(when(is_current_day, col("anomaly_count"))).alias("anomaly_count"),
            F.max(when(is_current_day, hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .where(col("anomaly_count").isNotNull())
    )


def estimate_amount_quantiles(
    events: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each user's event count and an approximate amount for each named quantile."""
    estimates = percentile_approx("amount", list(quantiles.values()), _AMOUNT_ACCURACY)
    return events.groupBy("user_id").agg(
        count("*").alias("event_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def estimate_alert_thresholds(
    scored: DataFrame, alert_rates: Sequence[float]
) -> DataFrame:
    """For each alert rate, estimate the absolute ``z_score`` exceeded by that fraction of scores."""
    thresholds = percentile_approx(
        F.abs("z_score"), [1 - rate for rate in alert_rates], _SCORE_ACCURACY
    )
    return (
        scored.agg(count("z_score").alias("scored_count"), thresholds.alias("sizes"))
        .select("*", posexplode(lit(list(alert_rates))).alias("position", "alert_rate"))
        .select(
            "alert_rate", "scored_count", get("sizes", "position").alias("threshold")
        )
    )


def find_heavy_users_by_period(
    df: DataFrame, time_col: str, period: timedelta, share: float
) -> DataFrame:
    """Return users whose estimated row count in a period is at least ``share`` of ``period_total``."""
    if share * HEAVY_SHARE_DENOMINATOR < 1:
        raise ValueError(
            f"share must be at least {1 / HEAVY_SHARE_DENOMINATOR}, not {share}"
        )
    return (
        df.where(col("user_id").isNotNull())
        .groupBy(floor_time(time_col, period).alias("period_start"))
        .agg(count("*").alias("period_total"), approx_top_users().alias("busiest"))
        .select("*", inline("busiest").alias("user_id", "estimated_count"))
        .where(col("estimated_count") >= col("period_total") * share)
        .select("period_start", "user_id", "period_total", "estimated_count")
    )
