"""Tests for window statistics and sigma-clipped baselines."""

import math
import statistics
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev, window

from spendwatch.operators.clipping import clipped_baselines
from spendwatch.operators.panes import window_statistics
from spendwatch.operators.profiles import compute_median_amounts
from spendwatch.plans.inputs import read_archived_events
from spendwatch.plans.statistics import sigma_clipped_baselines
from spendwatch.settings import SlidingWindowSpec
from tests import brute_force
from tests.builders import make_df, make_payment, generate_payments
from tests.compare import assert_same_rows, collect_rows, collect_column


def group_amounts_by_user(events):
    events_by_user = brute_force.group_by_user(events)
    return {
        user: [event["amount"] for event in user_events]
        for user, user_events in events_by_user.items()
    }


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    events = [
        make_payment(0, 10.0),
        make_payment(5, 20.0),
        make_payment(10, 30.0),
        make_payment(300, 40.0),
    ]
    windows_df = window_statistics(make_df(spark, events))
    assert Counter(
        collect_rows(windows_df.select("event_count", "mean_amount", "max_amount"))
    ) == {
        (2, 15.0, 20.0): 1,
        (3, 20.0, 30.0): 29,
        (2, 35.0, 40.0): 1,
        (1, 40.0, 40.0): 29,
    }


def test_merged_panes_match_builtin_sliding_window_across_blocks(spark):
    events_df = make_df(
        spark, generate_payments(Random(1), 1_500, "abc", seconds=40_000)
    )
    builtin_df = events_df.groupBy(
        window("event_time", "5 minutes", "10 seconds"), "user_id"
    ).agg(count("*"), avg("amount"), stddev("amount"), F.max("amount"))
    expected_df = builtin_df.select("window.*", *builtin_df.columns[1:])
    assert_same_rows(window_statistics(events_df), expected_df)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 59), st.integers(0, 500)), min_size=2, max_size=30
    ),
    st.sampled_from([0.0, 1e6]),
)
def test_stddev_is_numerically_stable_for_large_similar_amounts(
    spark, samples, base_amount
):
    events = [
        make_payment(second, base_amount + cents / 100) for second, cents in samples
    ]
    full_windows_df = window_statistics(make_df(spark, events)).where(
        col("event_count") == len(events)
    )
    expected = statistics.stdev(event["amount"] for event in events)
    stddevs = collect_column(full_windows_df, "stddev_amount")
    assert stddevs and stddevs == pytest.approx([expected] * len(stddevs), rel=1e-6)


def test_identical_amounts_have_exactly_zero_stddev(spark):
    events_df = make_df(
        spark, [make_payment(second * 0.7, 0.1) for second in range(100)]
    ).repartition(5)
    windows_df = window_statistics(events_df).select("mean_amount", "stddev_amount")
    assert set(collect_rows(windows_df)) == {(0.1, 0.0)}


def test_null_and_non_finite_amounts_are_counted_but_not_averaged(spark):
    events = [
        make_payment(1, 4.0),
        make_payment(2, None),
        make_payment(3, math.nan),
        make_payment(1, math.inf, "b"),
    ]
    windows_df = window_statistics(make_df(spark, events), SlidingWindowSpec.tumbling())
    assert_same_rows(
        windows_df.drop("window_start", "window_end"),
        [("a", 3, 4.0, None, 4.0), ("b", 1, None, None, None)],
    )


@pytest.mark.parametrize("length, slide", [(25, 10), (10, 20), (10, 0)])
def test_window_length_must_be_multiple_of_slide(length, slide):
    with pytest.raises(ValueError):
        SlidingWindowSpec(timedelta(seconds=length), timedelta(seconds=slide))


@pytest.mark.parametrize("data", ["tiny_data", "odd_data"])
def test_sigma_clipping_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    amounts_by_user = group_amounts_by_user(
        read_archived_events(spark, data_dir).toArrow().to_pylist()
    )
    expected = [
        (user, *brute_force.compute_sigma_clipped_stats(amounts))
        for user, amounts in amounts_by_user.items()
    ]
    assert_same_rows(sigma_clipped_baselines(spark, data_dir), expected)


def test_sigma_clipping_is_exact_when_all_amounts_share_one_bin(spark):
    rng = Random(2)
    amounts = [1e6 + rng.lognormvariate(0, 1) for _ in range(3_000)]
    clipped_df = clipped_baselines(
        make_df(spark, [make_payment(0, amount) for amount in amounts])
    )
    assert_same_rows(
        clipped_df, [("a", *brute_force.compute_sigma_clipped_stats(amounts))]
    )


def test_medians_are_exact(spark, odd_data):
    events_df = read_archived_events(spark, odd_data)
    amounts_by_user = group_amounts_by_user(events_df.toArrow().to_pylist())
    expected = [
        (user, statistics.median(amounts)) for user, amounts in amounts_by_user.items()
    ]
    assert_same_rows(compute_median_amounts(events_df), expected)
