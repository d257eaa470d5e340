"""Test the distributions and reproducibility of synthetic profiles and transactions."""

import math
import re
import statistics
from collections import Counter
from datetime import timedelta

import pytest

from spendwatch import schemas
from spendwatch.operators import ground_truth
from spendwatch.operators.evaluation import not_labelled_outlier
from spendwatch.plans import ground_truth as jobs
from spendwatch.plans.defaults import SEED, TRAFFIC_START
from spendwatch.plans.inputs import read_archived_events
from spendwatch.sources.datasets import Dataset
from tests import brute_force
from tests.builders import (
    timestamp_at,
    make_df,
    make_payment,
    make_profile,
    seconds_since_origin,
)
from tests.compare import assert_same_rows, collect_column


def test_profiles_are_uniform_and_independent(spark):
    count = 20_000
    profiles = (
        ground_truth.generate_profiles(spark.range(count), "id", SEED)
        .toArrow()
        .to_pydict()
    )
    tolerance = 2.2 * math.sqrt(count)
    for name, (low, high) in {"mu": (2.3, 4.0), "sigma": (0.3, 0.6)}.items():
        bin_counts = Counter(
            math.floor(4 * (value - low) / (high - low)) for value in profiles[name]
        )
        assert bin_counts == pytest.approx(
            dict.fromkeys(range(4), count / 4), abs=tolerance
        )
    location_counts = Counter(profiles["home_location"])
    assert location_counts == pytest.approx(
        dict.fromkeys(ground_truth.LOCATIONS, count / 8), abs=tolerance
    )
    assert abs(statistics.correlation(profiles["mu"], profiles["sigma"])) < 0.03
    assert all(
        re.fullmatch("dev_[0-9a-f]{8}", device) for device in profiles["device_id"]
    )


def test_profile_depends_only_on_account_id_and_seed(spark, odd_data):
    subset_df = jobs.draw_user_profiles(spark, odd_data)
    assert collect_column(subset_df, "user_id") == [
        "user_0000",
        "user_0007",
        "user_12345",
    ]
    all_profiles_df = ground_truth.generate_profiles(spark.range(20_000), "id", SEED)
    assert_same_rows(all_profiles_df.where("id IN (0, 7, 12345)"), subset_df)
    assert subset_df.intersect(
        jobs.draw_user_profiles(spark, odd_data, seed=1)
    ).isEmpty()


def test_generated_transactions_match_user_profiles(spark, small_data):
    profiles_df = Dataset(spark, small_data).profiles()
    profiles_by_user = {profile.user_id: profile for profile in profiles_df.collect()}
    transactions = (
        jobs.draw_transactions(spark, small_data).toArrow().sort_by("row_index")
    )
    residuals = []
    for index, row in enumerate(transactions.to_pylist()):
        profile = profiles_by_user[row["user_id"]]
        assert row["event_time"] == TRAFFIC_START + index * timedelta(milliseconds=2)
        assert (row["location"], row["device_id"]) == (
            profile.home_location,
            profile.device_id,
        )
        assert (
            row["amount"] == round(row["amount"], 2)
            and row["injected_anomaly"] is False
        )
        residuals.append((math.log(row["amount"]) - profile.mu) / profile.sigma)

    tolerance = 5 / math.sqrt(len(residuals))
    counts_by_user = Counter(transactions["user_id"].to_pylist())
    assert len(residuals) == 100 * len(profiles_by_user)
    assert statistics.fmean(residuals) == pytest.approx(0, abs=tolerance)
    assert statistics.stdev(residuals) == pytest.approx(1, abs=tolerance)
    assert all(35 <= counts_by_user[user] <= 180 for user in profiles_by_user)

    shuffled_df = profiles_df.repartition(7).sortWithinPartitions("mu")
    assert_same_rows(
        ground_truth.generate_transactions(shuffled_df, 100, TRAFFIC_START, SEED),
        transactions,
    )


@pytest.mark.parametrize("data", ["tiny_data", "odd_data"])
def test_injects_outlier_at_first_event_of_each_interval_except_earliest(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    normal_df = read_archived_events(spark, data_dir).where(not_labelled_outlier())
    profiles_df = Dataset(spark, data_dir).profiles()
    result = jobs.inject_outliers(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(["user_id", "event_time", "original_amount", "device_id"]),
        normal_df.select("user_id", "event_time", "amount", "device_id"),
    )

    def sort_key(row):
        return row["event_time"], row["user_id"], row["original_amount"]

    rows = result.to_pylist()
    first_key_by_interval = {
        seconds_since_origin(key[0]) // 30: key
        for key in sorted(map(sort_key, rows), reverse=True)
    }
    outliers = [row for row in rows if row["injected_anomaly"]]
    assert sorted(map(sort_key, outliers)) == sorted(first_key_by_interval.values())[1:]
    assert all(
        row["amount"] == row["original_amount"] or row["injected_anomaly"]
        for row in rows
    )

    median_by_user = {
        user: statistics.median(row["original_amount"] for row in user_rows)
        for user, user_rows in brute_force.group_by_user(rows).items()
    } | {profile.user_id: math.exp(profile.mu) for profile in profiles_df.collect()}
    assert all(
        39.9 < row["amount"] / median_by_user[row["user_id"]] < 120.1
        for row in outliers
    )
    assert {row["location"] for row in outliers} <= set(
        collect_column(profiles_df, "home_location")
    )
    assert_same_rows(
        ground_truth.plant_outliers(normal_df.repartition(5), profiles_df, SEED), result
    )


def test_injects_single_outlier_when_first_event_is_duplicated(spark):
    events_df = make_df(
        spark,
        [make_payment(0, 5.0), *[make_payment(30, 5.0)] * 3, make_payment(31, 5.0)],
    )
    profiles_df = make_df(spark, [make_profile("a")], schemas.USER_PROFILES)
    result_df = ground_truth.plant_outliers(events_df.repartition(3), profiles_df, SEED)
    assert_same_rows(
        result_df.select("event_time", "injected_anomaly"),
        [
            (timestamp_at(0), False),
            (timestamp_at(30), True),
            (timestamp_at(30), False),
            (timestamp_at(30), False),
            (timestamp_at(31), False),
        ],
    )
