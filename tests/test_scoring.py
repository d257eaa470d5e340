"""Tests for z-scores, outlier thresholds and baseline selection."""

import math
from datetime import timedelta
from functools import partial
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from spendwatch import schemas
from spendwatch.operators import self_cleaning
from spendwatch.operators.baselines import ClosedWindow, LatestWindow
from spendwatch.operators.revisions import current_baselines, newest_window_rows
from spendwatch.operators.scoring import flag_outliers, score_events
from spendwatch.operators.self_cleaning import flag_with_clean_baselines
from spendwatch.operators.stored_scoring import (
    flag_against_stored,
    score_against_stored,
)
from spendwatch.operators.trailing import flag_trailing_outliers
from spendwatch.plans.detection import self_cleaning_anomalies
from spendwatch.plans.inputs import read_archived_events
from tests import brute_force
from tests.builders import (
    DAY_SECONDS,
    make_df,
    make_payment,
    generate_payments,
    make_revision,
)
from tests.compare import assert_same_rows, collect_column

FLAG_COLUMNS = [*schemas.TRANSACTION_KEY, "z_score"]

DETECTORS = {
    "newest": (
        partial(flag_outliers, policy=LatestWindow()),
        brute_force.newest_window,
        False,
    ),
    "closed": (
        partial(flag_outliers, policy=ClosedWindow()),
        brute_force.closed_window,
        False,
    ),
    "trailing": (flag_trailing_outliers, brute_force.trailing_window, False),
    "self-cleaning": (flag_with_clean_baselines, brute_force.closed_window, True),
}


@pytest.mark.parametrize("name", DETECTORS)
def test_detector_matches_brute_force_across_blocks(spark, name):
    detector, baseline_fn, exclude_flagged = DETECTORS[name]
    rng = Random(3)
    events = generate_payments(rng, 1_200, "ab", seconds=22_000)
    events += generate_payments(rng, 500, "c", seconds=700)
    expected = brute_force.flags(events, baseline_fn, exclude_flagged)
    assert expected
    assert_same_rows(detector(make_df(spark, events)).select(*FLAG_COLUMNS), expected)


@pytest.mark.parametrize("name", DETECTORS)
def test_z_score_at_threshold_is_not_flagged(spark, name):
    baseline = [make_payment(0, 90.0), make_payment(0, 100.0), make_payment(0, 110.0)]
    candidates = [make_payment(10, amount) for amount in (130.0, 131.0, 70.0, 60.0)]
    flags_df = DETECTORS[name][0](make_df(spark, baseline + candidates).repartition(3))
    assert_same_rows(flags_df.select("amount", "z_score"), [(131.0, 3.1), (60.0, -4.0)])


def test_trailing_detector_accounts_for_events_at_window_boundaries(spark):
    """A burst at either window boundary lowers the stddev below that of the interior panes."""
    interior = [make_payment(100, 0.0, user) for user in "ab"] + [
        make_payment(110, 100.0, u) for u in "ab"
    ]
    bursts = [
        make_payment(second, 50.0, user) for second, user in [(6, "a"), (301, "b")]
    ] * 200
    events = (
        interior
        + bursts
        + [make_payment(second, 70.0, u) for second in (305, 307) for u in "ab"]
    )
    flags_df = flag_trailing_outliers(make_df(spark, events)).select(*FLAG_COLUMNS)
    assert_same_rows(flags_df, brute_force.flags(events, brute_force.trailing_window))
    assert sorted(collect_column(flags_df.where("amount = 70"), "user_id")) == [
        "a",
        "b",
        "b",
    ]


def test_trailing_detector_matches_brute_force_for_bursts_at_bucket_boundaries(spark):
    rng = Random(21)
    events = [
        make_payment(
            start + rng.randrange(40) / 100, round(rng.lognormvariate(3, 0.8), 2)
        )
        for start in (0, 9.8, 150, 300, 309.8)
        for _ in range(150)
    ]
    expected = brute_force.flags(events, brute_force.trailing_window)
    assert len(expected) > 10
    assert_same_rows(
        flag_trailing_outliers(make_df(spark, events)).select(*FLAG_COLUMNS), expected
    )


def test_latest_window_covers_one_pane_and_closed_window_covers_five_minutes(spark):
    events = [
        make_payment(0, 10.0),
        make_payment(5, 20.0),
        make_payment(10, 30.0),
        make_payment(20, 100.0),
    ]
    policies = {"newest": LatestWindow(), "closed": ClosedWindow()}
    shared_z_score = 15 / math.sqrt(50)
    assert_same_rows(
        score_events(make_df(spark, events), policies).select("amount", *policies),
        [
            (10.0, None, None),
            (20.0, None, None),
            (30.0, shared_z_score, shared_z_score),
            (100.0, 0.0, 8.0),
        ],
    )


def test_latest_window_expires_only_when_max_age_is_set(spark):
    events = [
        make_payment(0, 9.0),
        make_payment(0, 10.0),
        make_payment(0, 11.0),
        make_payment(9 * DAY_SECONDS, 50.0),
    ]
    policies = {
        "ever": LatestWindow(),
        "nine_days": LatestWindow(max_age=timedelta(days=9)),
        "a_week": LatestWindow(max_age=timedelta(days=7)),
    }
    scored_df = score_events(make_df(spark, events), policies).where("amount = 50")
    assert_same_rows(scored_df.select(*policies), [(40.0, 40.0, None)])


def test_scores_do_not_depend_on_currency_unit(spark):
    events_df = make_df(spark, generate_payments(Random(4), 300, "ab", seconds=900))
    rescaled_df = events_df.withColumn("amount", col("amount") * 137.5)
    flags_df, rescaled_flags_df = (
        flag_outliers(df, ClosedWindow()) for df in (events_df, rescaled_df)
    )
    assert_same_rows(
        flags_df.select("event_time", "z_score"),
        rescaled_flags_df.select("event_time", "z_score"),
    )


@pytest.mark.parametrize("data", ["tiny_data", "odd_data"])
def test_self_cleaning_job_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    events = read_archived_events(spark, data_dir).toArrow().to_pylist()
    expected = brute_force.flags(events, brute_force.closed_window, forget_flagged=True)
    assert_same_rows(
        self_cleaning_anomalies(spark, data_dir).select(*FLAG_COLUMNS), expected
    )


@pytest.mark.parametrize("hours", [7, 28])
def test_self_cleaning_propagates_flags_across_blocks(spark, hours):
    """Large amounts stay flagged only if the sequential scan has seen the initial small amounts."""
    seconds = range(0, hours * 3_600, 50)
    events = [make_payment(second, 10 + second % 7 / 10) for second in seconds]
    events += [make_payment(second, 900 + second % 11) for second in seconds[10:]]
    expected = brute_force.flags(events, brute_force.closed_window, forget_flagged=True)
    assert len(expected) >= len(seconds[10:])
    with patch.object(self_cleaning, "_walk", wraps=self_cleaning._walk) as walk_spy:
        flags_df = flag_with_clean_baselines(make_df(spark, events))
    assert walk_spy.call_count <= 4
    assert_same_rows(
        flags_df.select("event_time", "z_score"), [row[1::2] for row in expected]
    )


def test_stored_scoring_returns_zero_without_variance_and_drops_unknown_users(spark):
    stddev_by_user = {"a": 10.0, "flat": 0.0, "single": None, "broken": math.nan}
    revisions = [
        make_revision(0, 5, 100.0, stddev, user)
        for user, stddev in stddev_by_user.items()
    ]
    events = [make_payment(9, 140.0, user) for user in [*stddev_by_user, "new"]] + [
        make_payment(9, 70.0)
    ]
    scored_df = score_against_stored(
        make_df(spark, events), make_df(spark, revisions, schemas.WINDOW_METRICS)
    )
    assert_same_rows(
        scored_df.select("user_id", "z_score", "flagged"),
        [
            ("a", 4.0, True),
            ("a", -3.0, False),
            ("flat", 0.0, False),
            ("single", 0.0, False),
            ("broken", math.nan, False),
        ],
    )


def test_stored_scoring_accepts_highest_count_or_all_revisions_of_latest_window(spark):
    rows = [make_revision(-10, 9, 50.0, 5.0), make_revision(0, 3, 20.0, 10.0)]
    rows += [make_revision(0, 2, 15.0, 5.0, written=9)] * 2
    revisions_df = make_df(spark, rows, schemas.WINDOW_METRICS)
    event_df = make_df(spark, [make_payment(20, 100.0)])
    assert collect_column(
        flag_against_stored(event_df, current_baselines(revisions_df)), "z_score"
    ) == [8.0]
    per_revision_flags_df = flag_against_stored(
        event_df, newest_window_rows(revisions_df)
    )
    assert sorted(collect_column(per_revision_flags_df, "z_score")) == [8.0, 17.0, 17.0]


def test_max_age_excludes_stale_stored_baselines(spark):
    baselines_df = make_df(
        spark, [make_revision(0, 3, 20.0, 10.0)], schemas.WINDOW_METRICS
    )
    events_df = make_df(spark, [make_payment(360, 100.0), make_payment(361, 200.0)])
    flags_df = flag_against_stored(
        events_df, baselines_df, max_age=timedelta(minutes=1)
    )
    assert collect_column(flags_df, "amount") == [100.0]
