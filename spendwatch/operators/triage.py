"""Reports over the stored anomalies for analyst triage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    isnan,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from spendwatch.functions.clock import (
    MINUTE,
    floor_div,
    interval_index,
    interval_start,
    gap_exceeds,
    utc_date,
)
from spendwatch.operators.skew import join_by_user
from spendwatch.schemas import ANOMALIES, DATE_COLUMN, TRANSACTION_KEY


def deduplicate_flags(anomalies: DataFrame) -> DataFrame:
    """Keep each transaction's earliest flag and add ``flag_count``.

    Ties are broken by the highest absolute z-score.
    """
    # NaN is the greatest score but still sorts last when negated, so rank it first explicitly.
    sort_key = struct(
        "inserted_at",
        (~isnan("z_score")).alias("is_number"),
        (-F.abs("z_score")).alias("weakness"),
        "z_score",
        "window_mean",
        "window_stddev",
        "location",
        "device_id",
    )
    return (
        anomalies.groupBy(*TRANSACTION_KEY)
        .agg(F.min(sort_key).alias("first"), count("*").alias("flag_count"))
        .select("*", "first.*")
        .select(*ANOMALIES.names, "flag_count")
    )


def _flagged_transactions(anomalies: DataFrame) -> DataFrame:
    """Return one row per flagged transaction, with the columns that `_total_aggregates` expects."""
    return (
        anomalies.groupBy(*TRANSACTION_KEY)
        .agg(F.max(F.abs("z_score")).alias("max_abs_z"))
        .withColumns({"transaction_count": lit(1), "amount_sum": col("amount")})
    )


def _total_aggregates() -> list[Column]:
    return [
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("amount_sum").alias("amount_sum"),
        F.max("max_abs_z").alias("max_abs_z"),
    ]


def rank_most_flagged_users(anomalies: DataFrame, top_n: int) -> DataFrame:
    """Return each date's ``top_n`` users by flagged transaction count, ranked from 1."""
    user_totals = (
        _flagged_transactions(anomalies)
        .groupBy(utc_date("event_time").alias(DATE_COLUMN), "user_id")
        .agg(*_total_aggregates())
    )
    rank_window = Window.partitionBy(DATE_COLUMN).orderBy(
        desc("transaction_count"), desc("max_abs_z"), "user_id"
    )
    ranked = user_totals.select(
        DATE_COLUMN,
        row_number().over(rank_window).alias("user_rank"),
        *user_totals.columns[1:],
    )
    return ranked.where(col("user_rank") <= top_n)


def sessionize_flags(anomalies: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group each user's flagged transactions into sessions, split at gaps longer than ``max_gap``.

    Transactions in the same ``max_gap``-long interval always share a session. They are
    pre-aggregated, so the per-user sort handles one row per interval, regardless of flag volume.
    """
    interval_totals = (
        _flagged_transactions(anomalies)
        .groupBy("user_id", interval_index("event_time", max_gap))
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            *_total_aggregates(),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_same_session = ~gap_exceeds(lag("last").over(user_window), "first", max_gap)
    return (
        interval_totals.withColumn(
            "opens", when(is_same_session, None).otherwise(col("first"))
        )
        .withColumn("episode_start", F.max("opens").over(user_window))
        .groupBy("user_id", "episode_start")
        .agg(F.max("last").alias("episode_end"), *_total_aggregates())
    )


def summarize_by_date_and_location(
    anomalies: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Roll up flag counts and user profile mismatches by date and location, by date, and overall."""
    profile_lookup = profiles.select(
        "user_id", "home_location", col("device_id").alias("usual_device")
    )
    conditions = {
        "anomaly_count": lit(True),
        "away_count": col("location") != col("home_location"),
        "other_device_count": col("device_id") != col("usual_device"),
        "no_profile_count": col("home_location").isNull(),
    }
    user_counts = (
        join_by_user(anomalies, profile_lookup, "left")
        .groupBy(utc_date("event_time").alias(DATE_COLUMN), "location", "user_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    aggregates = [coalesce(F.sum(name), lit(0)).alias(name) for name in conditions]
    aggregates.insert(1, count_distinct("user_id").alias("distinct_users"))
    rollup_level = when(grouping("location") == 0, "location").otherwise("date")
    subtotals = user_counts.groupingSets(
        [[DATE_COLUMN, "location"], [DATE_COLUMN]], DATE_COLUMN, "location"
    ).agg(rollup_level.alias("rollup_level"), *aggregates)
    # On empty input a rollup returns no grand total row, but a global aggregate does.
    grand_total = user_counts.agg(lit("total").alias("rollup_level"), *aggregates)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "rollup_level", DATE_COLUMN, "location", *grand_total.columns[1:]
    )


def compute_rolling_summary(anomalies: DataFrame, window_minutes: int) -> DataFrame:
    """Summarize the ``window_minutes`` before each whole minute ``as_of``, omitting empty windows."""
    flags = anomalies.withColumn("minute", interval_index("event_time", MINUTE))
    minute, score = col("minute"), col("z_score")
    score_stats = (
        flags.groupBy("minute")
        .agg(
            count("*").alias("rows"),
            F.sum(score).alias("sum"),
            F.max(score).alias("max"),
        )
        .withColumn("end", explode(sequence(minute + 1, minute + window_minutes)))
        .groupBy("end")
        .agg(
            F.sum("rows").alias("total_anomalies"),
            (F.sum("sum") / F.sum("rows")).alias("avg_z_score"),
            F.max("max").alias("max_z_score"),
        )
    )
    return score_stats.join(
        _count_rolling_distinct_users(flags, window_minutes), "end"
    ).select(
        interval_start(col("end"), MINUTE).alias("as_of"),
        "total_anomalies",
        "distinct_users",
        "avg_z_score",
        "max_z_score",
    )


def _count_rolling_distinct_users(flags: DataFrame, window_minutes: int) -> DataFrame:
    """Count exact distinct users per window ``end``, without exploding each user into every window.

    Time is bucketed into periods of one window length. A window ending ``k`` minutes into a period
    contains a user if their first flag in that period is before minute ``k``, or their last flag in
    the previous period is at or after minute ``k``. Users with the same pair of offsets are counted
    together, and only those counts are exploded across the windows.
    """
    flag_period = floor_div(col("minute"), window_minutes)
    offset = pmod("minute", lit(window_minutes))
    is_current_period = col("period") == flag_period
    k = col("k")
    return (
        flags.withColumn("period", explode(array(flag_period, flag_period + 1)))
        .groupBy("period", "user_id")
        .agg(
            F.min(when(is_current_period, offset)).alias("first"),
            F.max(when(~is_current_period, offset)).alias("last_before"),
        )
        .groupBy("period", "first", "last_before")
        .agg(count("*").alias("users"))
        .withColumn("k", explode(sequence(lit(0), lit(window_minutes - 1))))
        .where((col("first") < k) | (col("last_before") >= k))
        .groupBy((col("period") * window_minutes + k).alias("end"))
        .agg(F.sum("users").alias("distinct_users"))
    )
