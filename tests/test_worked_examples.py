"""Test jobs on small synthetic inputs with hand-computed results, focusing on edge cases."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendwatch.plans import (
    audits,
    baselines,
    detection,
    evaluation,
    ingest,
    learning,
    triage,
)
from tests.builders import (
    DAY_SECONDS,
    timestamp_at,
    make_flag,
    make_message,
    make_payment,
    make_profile,
    make_raw_message,
    make_revision,
    write_tables,
)
from tests.compare import assert_same_rows

DAY_ONE = date(2024, 1, 1)
DAY_TWO = date(2024, 1, 2)
ONE_MICROSECOND = 0.000001
OUTCOMES = ["tp", "fp", "fn", "tn"]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, options=None, **tables):
        return job(spark, write_tables(tmp_path, **tables), **(options or {}))

    return run_job


def make_baseline_payments(second=0, user="a", **fields):
    """Build three payments with the same timestamp, mean 20 and standard deviation 10."""
    return [
        make_payment(second, amount, user, **fields) for amount in (10.0, 20.0, 30.0)
    ]


def make_outlier(second, amount=100.0, user="a"):
    return make_payment(second, amount, user, injected_anomaly=True)


def make_request(request_id, endpoint, second, **fields):
    return {
        "request_id": request_id,
        "endpoint": endpoint,
        "requested_at": timestamp_at(second),
    } | fields


def test_log_scale_flags_both_low_and_high_outliers(run):
    history = [make_payment(0, amount) for amount in (10.0, 100.0, 1_000.0, 0.0, -5.0)]
    new_payments = [make_payment(10, amount) for amount in (0.01, 1e6, 1e4, -1.0)]
    flags = run(detection.anomalies_log_scale, transactions=history + new_payments)
    expected = [(0.01, -4.0, 100.0), (1e6, 4.0, 100.0)]
    assert_same_rows(flags.select("amount", "z_score", "usual_amount"), expected)


def test_min_baseline_count_is_inclusive(run):
    rows = [*make_baseline_payments(injected_anomaly=False), make_outlier(10)]
    sweep = run(evaluation.baseline_size_sweep, {"sizes": [3, 4]}, transactions=rows)
    metrics = sweep.select("min_baseline_count", "scored_count", *OUTCOMES)
    assert_same_rows(metrics, [(3, 1, 1, 0, 0, 3), (4, 0, 0, 0, 1, 3)])


def test_detection_latency_uses_first_flag_and_inclusive_deadlines(run):
    flags = [make_flag(0, "a", 4.0, written=10), make_flag(0, "a", 5.0, written=9_999)]
    flags += [make_flag(0, "b", 4.0, written=61), make_flag(0, "c", 4.0, written=3_601)]
    report = run(audits.detection_latency, anomalies=flags)
    assert_same_rows(report, [(DAY_ONE, 3, 1, 1, 2, 1_224.0, 3_601.0)])


def test_table_is_stale_or_overdue_only_past_threshold(run):
    now = 7 * DAY_SECONDS
    health = run(
        audits.result_table_health,
        {"now": timestamp_at(now)},
        window_metrics=[
            make_revision(0, 1, 1.0, written=now - 300),
            make_revision(-10, 1, 1.0),
        ],
        anomalies=[make_flag(5, "a", 4.0, written=now - 301)],
    )
    assert_same_rows(
        health,
        [
            ("window_metrics", "ok", timestamp_at(now - 300), timestamp_at(0), 2, 1),
            ("anomalies", "stale", timestamp_at(now - 301), timestamp_at(5), 1, 0),
        ],
    )


def test_empty_tumbling_window_does_not_fall_back_to_older_window(run):
    rows = [
        *make_baseline_payments(299),
        make_payment(599, 60.0),
        make_payment(300, 50.0),
        *make_baseline_payments(0, "b"),
        make_payment(600, 60.0, "b"),
    ]
    flags = run(detection.anomalies_tumbling_window, transactions=rows)
    assert_same_rows(flags.select("event_time", "z_score"), [(timestamp_at(599), 4.0)])


def test_fixed_amount_threshold_is_exclusive(run):
    rows = [
        make_payment(0, amount) for amount in (500.0, 500.01, 500.01, -900.0, math.inf)
    ]
    flags = run(
        detection.anomalies_fixed_amount,
        transactions=[*rows, make_payment(0, 900.0, None)],
    )
    assert_same_rows(flags, [(timestamp_at(0), "a", 500.01, None, None)] * 2)


def test_sparse_events_are_scored_against_last_active_12_hour_window(run, tmp_path):
    seconds = [0, 1, 43_199, 30 * DAY_SECONDS]
    values = [10.0, 20.0, 30.0, 60.0]
    times = [timestamp_at(second).replace(tzinfo=None) for second in seconds]
    events = {
        "event_id": [1, 2, 3, 4],
        "user_id": [7] * 4,
        "ts": times,
        "value": values,
    }
    pq.write_table(pa.table(events), tmp_path / "events.parquet")
    assert_same_rows(
        run(detection.anomalies_on_events), [(4, 7, times[3], 60.0, 4.0, 20.0, 10.0)]
    )


def test_event_in_own_baseline_needs_ten_other_events_to_be_flagged(run):
    def make_burst(user, normal_count):
        return [
            *[make_payment(10, 20.0, user)] * normal_count,
            make_payment(10, 100.0, user),
        ]

    rows = [
        *make_baseline_payments(),
        *make_burst("a", 10),
        *make_baseline_payments(user="b"),
        *make_burst("b", 9),
        *make_burst("c", 10),
    ]
    assert_same_rows(
        run(detection.race_sensitive_flags, transactions=rows).drop(
            "event_time", "amount"
        ),
        [
            ("a", 8.0, 10 / math.sqrt(11), "both"),
            ("b", 8.0, 9 / math.sqrt(10), "before"),
            ("c", None, 10 / math.sqrt(11), "after"),
        ],
    )


def test_baseline_policy_disagreements_are_reported_in_both_directions(run):
    rows = [
        *make_baseline_payments(),
        make_payment(310, 60.0),
        *make_baseline_payments(user="both"),
        make_payment(300, 60.0, "both"),
    ]
    rows += [make_payment(10 * step, 10.0 * step, "b") for step in (1, 2, 3, 6)]
    disagreements = run(detection.baseline_policy_disagreements, transactions=rows)
    expected = [("a", 4.0, None, "newest_window"), ("b", 0.0, 4.0, "closed_window")]
    assert_same_rows(disagreements.drop("event_time", "amount"), expected)


def test_stored_baseline_is_stale_only_after_one_day(run):
    stale_cutoff = 300 + DAY_SECONDS
    messages = [
        make_message(stale_cutoff, 50.0),
        make_message(stale_cutoff + 1, 51.0),
        make_message(0, 9.0, "b"),
        make_message(0, 9.0, "c"),
    ]
    revisions = [make_revision(0, 3, 20.0, 10.0), make_revision(0, 3, 20.0, 0.0, "b")]
    assert_same_rows(
        run(
            baselines.baseline_coverage,
            topic_messages=messages,
            window_metrics=revisions,
        ),
        [
            ("usable", 1, 1, 0),
            ("stale", 1, 1, 1),
            ("flat", 1, 1, 0),
            ("missing", 1, 1, 0),
        ],
    )


def test_rescoring_uses_baseline_as_of_flag_insert_time(run):
    revisions = [
        make_revision(0, 3, 20.0, 10.0, written=5),
        make_revision(10, 2, 70.0, 10.0, written=8),
    ]
    revisions += [make_revision(0, 9, 0.0, 1.0, written=9)]
    flags = [make_flag(0, "a", 4.0, written=second) for second in (4, 5, 9)]
    rescored = run(
        baselines.rescore_stored_anomalies, window_metrics=revisions, anomalies=flags
    )
    assert_same_rows(
        rescored.select("inserted_at", "new_z_score", "verdict"),
        [
            (timestamp_at(4), None, "no_baseline"),
            (timestamp_at(5), 8.0, "confirmed"),
            (timestamp_at(9), 3.0, "cleared"),
        ],
    )


def test_flag_appears_in_next_sixty_rolling_summaries(run):
    summaries = run(
        triage.rolling_anomaly_summary,
        anomalies=[make_flag(0, "a", 4.0), make_flag(60, "a", -6.0)],
    )
    overlap_rows = [
        (timestamp_at(60 * minute), 2, 1, -1.0, 4.0) for minute in range(2, 61)
    ]
    assert_same_rows(
        summaries,
        [
            (timestamp_at(60), 1, 1, 4.0, 4.0),
            *overlap_rows,
            (timestamp_at(3_660), 1, 1, -6.0, -6.0),
        ],
    )


def test_users_rank_by_transactions_then_score_then_name(run):
    flags = [
        make_flag(0, "z", 4.0),
        make_flag(1, "z", 4.0),
        *[make_flag(0, "y", 4.0), make_flag(0, "y", -9.0)] * 2,
    ]
    flags += [make_flag(0, user, 5.0) for user in "abcdefghi"]
    tied_rows = [
        (DAY_ONE, rank, user, 1, 100.0, 5.0) for rank, user in enumerate("abcdefgh", 3)
    ]
    assert_same_rows(
        run(triage.top_flagged_users, anomalies=flags),
        [
            (DAY_ONE, 1, "z", 2, 200.0, 4.0),
            (DAY_ONE, 2, "y", 1, 100.0, 9.0),
            *tied_rows,
        ],
    )


def test_null_location_is_grouped_but_not_counted_as_away_from_home(run):
    abroad = {"location": "abroad"}
    flags = [
        make_flag(0, "a", 4.0) | {"device_id": "new"},
        make_flag(0, "a", 4.0) | abroad,
    ]
    flags += [make_flag(0, "b", 4.0) | abroad]
    assert_same_rows(
        run(
            triage.anomaly_location_rollup,
            anomalies=flags,
            user_profiles=[make_profile("a")],
        ),
        [
            ("location", DAY_ONE, None, 1, 1, 0, 1, 0),
            ("location", DAY_ONE, "abroad", 2, 2, 1, 0, 1),
            ("date", DAY_ONE, None, 3, 2, 1, 1, 1),
            ("total", None, None, 3, 2, 1, 1, 1),
        ],
    )


def test_detectors_use_different_lookback_periods(run):
    rows = [
        *make_baseline_payments(),
        make_outlier(10),
        *make_baseline_payments(user="b"),
        make_outlier(600, user="b"),
    ]
    rows += [
        *make_baseline_payments(user="c"),
        make_payment(310, 501.0, "c", injected_anomaly=False),
    ]
    assert_same_rows(
        run(evaluation.detector_comparison, transactions=rows),
        [
            ("newest_window", 2, 1, 0, 0, 2 / 3, 1.0),
            ("closed_window", 1, 0, 1, 1, 1.0, 0.5),
            ("tumbling_window", 0, 1, 2, 0, 0.0, 0.0),
            ("fixed_amount", 0, 1, 2, 0, 0.0, 0.0),
        ],
    )


def test_lookback_equals_window_length(run):
    rows = [
        *make_baseline_payments(),
        make_outlier(69),
        *make_baseline_payments(user="b"),
        make_outlier(910, user="b"),
    ]
    sweep = run(evaluation.window_length_sweep, transactions=rows)
    assert_same_rows(
        sweep.select("window_seconds", "scored_count", "tp", "fn"),
        [
            (10, 0, 0, 2),
            (60, 1, 1, 1),
            (300, 1, 1, 1),
            (900, 1, 1, 1),
            (3_600, 2, 2, 0),
        ],
    )


def test_missed_outlier_is_assigned_first_matching_cause(run):
    rows = [
        make_outlier(0, 10.0),
        make_outlier(10, 20.0),
        make_payment(10, 30.0),
        make_outlier(20, 40.0),
    ]
    rows += [
        *make_baseline_payments(user="b"),
        make_outlier(10, 50.0, "b"),
        make_outlier(10, 51.0, "b"),
    ]
    assert_same_rows(
        run(evaluation.missed_outlier_causes, transactions=rows).drop(
            "user_id", "event_time"
        ),
        [
            (10.0, 0, None, "no_baseline"),
            (20.0, 1, 0.0, "flat_baseline"),
            (40.0, 3, 2.0, "masked"),
            (50.0, 3, 3.0, "too_small"),
        ],
    )


def test_fixed_threshold_underflags_low_spenders_and_overflags_high_spenders(run):
    rows = [
        *make_baseline_payments(),
        make_outlier(10),
        make_payment(0, 900.0, "big", injected_anomaly=False),
    ]
    profiles = [
        make_profile("a", math.log(19.99)),
        make_profile("big", math.log(100.01)),
    ]
    metrics_by_level = run(
        evaluation.evaluation_by_spending_level,
        transactions=[*rows, make_payment(0, 1.0, "new")],
        user_profiles=profiles,
    )
    assert_same_rows(
        metrics_by_level.select("detector", "spending_level", *OUTCOMES),
        [
            ("closed_window", "low", 1, 0, 0, 0),
            ("fixed_amount", "low", 0, 0, 1, 0),
            ("closed_window", "high", 0, 0, 0, 1),
            ("fixed_amount", "high", 0, 1, 0, 0),
            ("closed_window", "unknown", 0, 0, 0, 0),
            ("fixed_amount", "unknown", 0, 0, 0, 0),
        ],
    )


def test_profile_fit_excludes_outliers_and_refunds(run):
    rows = [
        make_payment(0, math.exp(1)),
        make_payment(0, math.exp(3)),
        make_outlier(0),
        make_payment(0, 0.0),
    ]
    rows += [make_payment(0, 1.0, "b")]
    fitted_profiles = run(
        learning.fit_spending_profiles,
        transactions=rows,
        user_profiles=[make_profile("a", 2.5)],
    )
    assert_same_rows(
        fitted_profiles, [("a", 2, 2.0, 1.0, -0.5), ("b", 1, 0.0, 0.0, None)]
    )


def test_user_without_fitted_profile_falls_back_to_global_profile(run):
    rows = [
        make_payment(0, math.exp(1)),
        make_payment(100 - ONE_MICROSECOND, math.exp(3)),
        make_payment(100, math.exp(6)),
    ]
    rows += [make_payment(100, math.exp(4)), make_payment(100, math.exp(-2), "new")]
    flags = run(
        learning.learned_profile_anomalies,
        {"split": timestamp_at(100)},
        transactions=rows,
    )
    expected = [("a", "user", 2.0, 1.0, 4.0), ("new", "global", 2.0, 1.0, -4.0)]
    assert_same_rows(flags.drop("event_time", "amount"), expected)


def test_reset_requires_later_revision_with_lower_count(run):
    revisions = [
        make_revision(0, 2, 1.0),
        make_revision(0, 2, 1.0, written=1),
        make_revision(0, 1, 1.0, written=2),
    ]
    revisions += [
        make_revision(10, 2, 1.0),
        make_revision(10, 1, 1.0),
        make_revision(DAY_SECONDS, 1, 1.0),
    ]
    expected = [(DAY_ONE, 5, 2, 3, 1, 1), (DAY_TWO, 1, 1, 1, 0, 0)]
    assert_same_rows(run(audits.revision_log_audit, window_metrics=revisions), expected)


def test_consecutive_missing_offsets_count_as_one_gap(run):
    keys_by_offset = {5: b"a", 6: b"a", 9: b"A", 11: None}
    messages = [
        make_raw_message(b"xy", offset=offset, key=key)
        for offset, key in keys_by_offset.items()
    ]
    audit = run(
        audits.topic_partition_audit,
        topic_messages=[*messages, make_raw_message(None, partition=1)],
    )
    assert_same_rows(audit, [(0, 4, 5, 11, 3, 2, 8, 2, 2), (1, 1, 0, 0, 0, 0, 0, 0, 0)])


def test_each_ten_seconds_of_watermark_delay_keeps_one_more_window_open(run):
    rows = [
        make_payment(1_000, 1.0),
        make_payment(690, 1.0, received_at=timestamp_at(1_010)),
    ]
    partially_dropped = [
        (delay, 1, 1, 0, (310 - delay) // 10) for delay in (30, 60, 120, 300)
    ]
    assert_same_rows(
        run(audits.watermark_delay_sweep, transactions=rows),
        [(0, 1, 0, 1, 30), (10, 1, 0, 1, 30), *partially_dropped, (600, 2, 0, 0, 0)],
    )


def test_trigger_writes_each_open_window_once(run):
    messages = [make_message(1_000, 1.0), make_message(990, 1.0, arrived=1_009)]
    messages += [
        make_message(840, 1.0, arrived=1_010),
        make_message(0, 1.0, "b", arrived=1_010),
    ]
    expected = [(timestamp_at(1_000), 2, 1, 31), (timestamp_at(1_010), 2, 2, 20)]
    assert_same_rows(
        run(audits.trigger_load_profile, topic_messages=messages), expected
    )


def test_schema_drift_uses_last_duplicate_key_and_treats_quoted_values_as_strings(run):
    payloads = [
        rb'{"amount": 1, "amount": "NaN", "Amount": [1], "": {"a": 1, "a": 2}}',
        rb'{"amount": -Infinity, "note": "\"true\\", "user_id": true}',
        b'{"amount": NaN, "user_id": null}',
        b'{"amount": 1} and more',
        b"[{}]",
    ]
    messages = [
        make_raw_message(payload, arrival_second)
        for arrival_second, payload in enumerate(payloads)
    ]
    missing_fields = ["timestamp", "location", "device_id", "injected_anomaly"]
    assert_same_rows(
        run(ingest.payload_schema_drift, topic_messages=messages),
        [
            ("amount", "string", "mistyped", 1, timestamp_at(0), timestamp_at(0)),
            ("amount", "number", "ok", 2, timestamp_at(1), timestamp_at(2)),
            ("Amount", "array", "unknown", 1, timestamp_at(0), timestamp_at(0)),
            ("", "object", "unknown", 1, timestamp_at(0), timestamp_at(0)),
            ("note", "string", "unknown", 1, timestamp_at(1), timestamp_at(1)),
            ("user_id", "missing", "absent", 1, timestamp_at(0), timestamp_at(0)),
            ("user_id", "boolean", "mistyped", 1, timestamp_at(1), timestamp_at(1)),
            ("user_id", "null", "absent", 1, timestamp_at(2), timestamp_at(2)),
            *(
                (name, "missing", "absent", 3, timestamp_at(0), timestamp_at(2))
                for name in missing_fields
            ),
        ],
    )
