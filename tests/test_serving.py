"""Tests for read request validation and anomaly sessionization."""

from datetime import timedelta

import pytest

from spendwatch import schemas
from spendwatch.operators import requests, triage
from spendwatch.operators.validation import filter_rejected
from tests.builders import timestamp_at, make_flag, make_df, make_revision
from tests.compare import assert_same_rows, collect_column

NOW = timestamp_at(900)


@pytest.fixture(scope="module")
def anomalies(spark):
    rows = [
        make_flag(-1, "c", 9.0),
        make_flag(0, "a", 4.0),
        make_flag(10, "a", -8.0),
        make_flag(901, "b", 7.0),
    ]
    return make_df(spark, rows, schemas.ANOMALIES)


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        make_revision(-10, 5, 99.0),
        make_revision(0, 1, 10.0),
        make_revision(0, 3, 30.0, user="b"),
    ]
    return make_df(spark, [*rows, make_revision(20, 2, 6.0)], schemas.WINDOW_METRICS)


def test_rejected_requests_include_reason(spark):
    base_request = {"requested_at": NOW, "endpoint": "metrics"}
    rows = [
        base_request,
        base_request | {"lookback_minutes": 0, "row_limit": 0},
        base_request | {"row_limit": 5_001},
    ]
    rejected_df = filter_rejected(
        requests.validate_metrics_requests(make_df(spark, rows, schemas.READ_REQUESTS))
    )
    assert collect_column(rejected_df, "reason") == [
        "lookback_out_of_range",
        "limit_out_of_range",
    ]


def test_sessionize_merges_flags_exactly_one_session_gap_apart(spark):
    rows = [make_flag(second, "a", 5.0) for second in (-300, 0, 0, 300.000001)]
    episodes_df = triage.sessionize_flags(
        make_df(spark, rows, schemas.ANOMALIES), timedelta(minutes=5)
    )
    assert_same_rows(
        episodes_df.select("episode_start", "transaction_count"),
        [(timestamp_at(-300), 2), (timestamp_at(300.000001), 1)],
    )
