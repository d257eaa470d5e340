"""Test that approximate aggregations match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from spendwatch.plans import estimates
from spendwatch.plans.inputs import read_archived_events, compute_closed_window_scores
from spendwatch.sources.datasets import Dataset
from tests.compare import collect_rows, collect_column


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_flagged_users(spark, data_dir):
    users_by_day = defaultdict(list)
    for event_time, user in collect_rows(
        Dataset(spark, data_dir).anomalies().select("event_time", "user_id")
    ):
        users_by_day[event_time.date()].append(user)
    rows = collect_rows(estimates.approx_flagged_users(spark, data_dir))
    assert {day: count for day, count, *_ in rows} == {
        day: len(users_by_day[day]) for day in users_by_day
    }
    for day, _, daily_estimate, weekly_estimate in rows:
        weekly_users = {
            user
            for days_back in range(7)
            for user in users_by_day[day - timedelta(days=days_back)]
        }
        assert daily_estimate == pytest.approx(len(set(users_by_day[day])), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_users), rel=0.05)


def test_approx_amount_quantiles(spark, data_dir):
    amounts_by_user = defaultdict(list)
    for user, amount in collect_rows(
        read_archived_events(spark, data_dir).select("user_id", "amount")
    ):
        amounts_by_user[user].append(amount)
    rows = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert {user: n for user, n, *_ in rows} == {
        user: len(amounts) for user, amounts in amounts_by_user.items()
    }
    for user, n, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert estimate in amounts_by_user[user]
            assert (
                sum(amount < estimate for amount in amounts_by_user[user])
                <= (probability + 0.005) * n + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts_by_user[user])
                >= (probability - 0.005) * n - 1
            )


def test_approx_alert_thresholds(spark, data_dir):
    scores = collect_column(compute_closed_window_scores(spark, data_dir), "z_score")
    abs_scores = [abs(score) for score in scores if score is not None]
    rows = collect_rows(estimates.approx_alert_thresholds(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (rate, len(abs_scores)) for rate in (0.05, 0.01, 0.001)
    ]
    for rate, n, threshold in rows:
        assert (
            sum(abs_score > threshold for abs_score in abs_scores)
            <= (rate + 0.0002) * n + 1
        )
        assert (
            sum(abs_score >= threshold for abs_score in abs_scores)
            >= (rate - 0.0002) * n - 1
        )


def test_approx_heavy_users(spark, data_dir):
    transactions_df = (
        Dataset(spark, data_dir)
        .transactions()
        .select("received_at", "user_id")
        .dropna()
    )
    hour_user_pairs = [
        (ts.replace(minute=0, second=0, microsecond=0), user)
        for ts, user in collect_rows(transactions_df)
    ]
    exact_counts = Counter(hour_user_pairs)
    hourly_totals = Counter(hour for hour, _ in hour_user_pairs)
    rows = collect_rows(estimates.approx_heavy_users(spark, data_dir))
    heavy_hitters = {
        pair
        for pair, count in exact_counts.items()
        if count >= 0.02 * hourly_totals[pair[0]]
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for hour, user, total, estimate in rows:
        assert total == hourly_totals[hour] and exact_counts[hour, user] >= 0.01 * total
        assert abs(estimate - exact_counts[hour, user]) <= 0.01 * total
