"""Scalability tests: pushdown, column pruning, skew handling and JVM-only execution."""

import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    sin,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from spendwatch.operators.baselines import ClosedWindow
from spendwatch.operators.classifier import with_features
from spendwatch.operators.evaluation import missed_outliers
from spendwatch.operators.ordered import OrderedScan, top_n_per_group
from spendwatch.operators.scoring import flag_outliers, score_events
from spendwatch.operators.self_cleaning import flag_with_clean_baselines
from spendwatch.operators.skew import find_heavy_users, join_by_user
from spendwatch.operators.stored_scoring import rescore
from spendwatch.operators.trailing import flag_trailing_outliers
from spendwatch.plans import baselines, detection, evaluation, statistics
from spendwatch.session import session_settings
from spendwatch.streaming.runtime import share_via_shuffle
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_column,
)

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one user accounts for a third of the rows."""
    user_id = when(col("id") % 3 == 0, "busy").otherwise(
        (col("id") % 1_000).cast("string")
    )
    return spark.range(30_000, numPartitions=16).withColumn("user_id", user_id)


def test_newest_window_detector_aggregates_panes_once(spark, tiny_data):
    plan = get_physical_plan(detection.anomalies_newest_window(spark, tiny_data))
    assert plan.count("FileScan") == 2


def test_sliding_windows_are_exploded_after_last_shuffle(spark, tiny_data):
    plan = get_physical_plan(statistics.sliding_window_stats(spark, tiny_data))
    assert (
        plan.index("Generate") < plan.index("Exchange") and plan.count("Exchange") == 2
    )
    assert (
        "ReadSchema: struct<user_id:string,event_time:timestamp,amount:double>" in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        detection.anomalies_newest_window,
        detection.anomalies_closed_window,
        detection.anomalies_trailing_window,
        baselines.snapshot_scores,
        baselines.rescore_stored_anomalies,
        evaluation.detector_comparison,
    ],
)
def test_jobs_use_only_equi_joins_and_no_python_udfs(spark, tiny_data, job):
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        plan = get_physical_plan(job(spark, tiny_data))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|InArrow|InPandas", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    users_df = (
        skewed.where("id < 500").select("user_id", lit(1).alias("known")).distinct()
    )
    assert_same_rows(
        join_by_user(skewed, users_df, how), skewed.join(users_df, "user_id", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    assert find_heavy_users(skewed) == ["busy"]
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = join_by_user(skewed, skewed.select("user_id").distinct())
        rows = collect_rows(joined_df.select("user_id", spark_partition_id()))
    hot_key_counts = Counter(
        partition_id for user_id, partition_id in rows if user_id == "busy"
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


def rescored(events):
    stored_df = events.withColumn("inserted_at", col("event_time"))
    stats = dict.fromkeys(
        ["event_count", "mean_amount", "stddev_amount"], col("amount")
    )
    return rescore(
        stored_df, stored_df.withColumns({"window_end": col("event_time"), **stats})
    )


JOINS_BY_USER_AND_TIME = {
    "scores": lambda events: score_events(events, {"z_score": ClosedWindow()}),
    "flags": flag_outliers,
    "trailing": flag_trailing_outliers,
    "self-cleaning": flag_with_clean_baselines,
    "missed": lambda events: missed_outliers(events, ClosedWindow(), 3.0),
    "features": with_features,
    "rescored": rescored,
}


@pytest.mark.parametrize("name", JOINS_BY_USER_AND_TIME)
def test_aqe_splits_join_skewed_on_single_timestamp(spark, skewed, name):
    in_burst = (col("user_id") == "busy") & (col("id") > 100)
    events = skewed.withColumns(
        {
            "event_time": timestamp_seconds(when(in_burst, 110).otherwise(col("id"))),
            "amount": 2 + sin("id") + when(in_burst, 50).otherwise(0),
            "location": lit("home"),
            "injected_anomaly": lit(True),
        }
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = JOINS_BY_USER_AND_TIME[name](events)
        row_count = len(joined_df.collect())
        assert "skew=true" in get_physical_plan(joined_df)
    burst_count = events.where(in_burst).count()
    total_count = events.count()
    # A trailing baseline also flags the "busy" user's third amount: 1.72 after 2.00 and 2.14.
    flag_counts = {
        "flags": burst_count,
        "self-cleaning": burst_count,
        "trailing": burst_count + 1,
    }
    assert row_count == {**flag_counts, "missed": total_count - burst_count}.get(
        name, total_count
    )


def test_blockwise_running_sums_match_sequential_sums(spark):
    scan = OrderedScan([], col("id"), floor(col("id") / 7), strict=True)
    running_sums_df = scan.sums(spark.range(-20, 30), {"before": col("id")}).orderBy(
        "id"
    )
    assert collect_column(running_sums_df, "before") == [0, *accumulate(range(-20, 29))]


def test_top_n_applies_per_group_limit(skewed):
    limit = (
        when(col("user_id") == "busy", 3).when(col("user_id") == "1", 1).otherwise(0)
    )
    top_n_df = top_n_per_group(skewed, ["user_id"], [col("id")], limit)
    assert_same_rows(
        top_n_df, [(0, "busy", 1), (3, "busy", 2), (6, "busy", 3), (1, "1", 1)]
    )


def test_shared_shuffle_colocates_by_user_and_source_and_distributes_hot_key(
    spark, skewed
):
    source_df = skewed.withColumn("source", spark_partition_id())
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        shuffled_df = share_via_shuffle(source_df, "user_id")
        rows = collect_rows(
            shuffled_df.select("user_id", "source", spark_partition_id())
        )
    assert len(set(rows)) == len({(user_id, source) for user_id, source, _ in rows})
    hot_key_counts = Counter(
        partition_id for user_id, _, partition_id in rows if user_id == "busy"
    )
    assert (
        hot_key_counts.total() == 10_000
        and max(hot_key_counts.values()) < hot_key_counts.total() / 2
    )
