"""Test rerunning jobs against existing output after input is appended or modified."""

from datetime import date
from pathlib import Path

import pytest

from spendwatch import schemas
from spendwatch.operators.scoring import flag_outliers
from spendwatch.plans import evaluation, ingest, streams
from spendwatch.session import SHUFFLE_PARTITIONS, session_settings
from spendwatch.sources.datasets import Dataset
from tests.builders import (
    DAY_SECONDS,
    timestamp_at,
    make_flag,
    make_message,
    assign_offsets,
    make_payment,
    make_revision,
    write_tables,
)
from tests.compare import assert_same_rows, collect_column

BASELINE_PAYMENTS = [
    make_payment(second, 10.0 * second, injected_anomaly=False) for second in (1, 2, 3)
]
OUTLIER_PAYMENT = make_payment(DAY_SECONDS, 100.0, injected_anomaly=True)
BASELINE_MESSAGES = [make_message(second, 10.0 * second) for second in (1, 2, 3)]


@pytest.fixture
def run(spark, tmp_path):
    """Yield a helper that runs a job on the given tables, reusing one default output directory."""

    def run_job(job, options=None, **tables):
        options = {"output": str(tmp_path / "output")} | (options or {})
        return job(spark, write_tables(tmp_path, **tables), **options)

    with session_settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        yield run_job


@pytest.fixture
def stored(spark, tmp_path):
    def read_table(name, schema, output="output"):
        return (
            Dataset(spark, str(tmp_path / output))
            .table(name, schema)
            .drop("inserted_at")
        )

    return read_table


def list_partition_files(path, day):
    return set(Path(path).rglob(f"utc_date={day}/**/*.parquet"))


def test_resumed_stream_processes_new_messages(run, stored, tmp_path):
    job = streams.stream_anomaly_engine
    messages = assign_offsets([*BASELINE_MESSAGES, make_message(900, 100.0)])
    assert run(job, topic_messages=messages[:3]).isEmpty()
    assert collect_column(run(job, topic_messages=messages), "z_score") == [8.0]
    run(job, {"output": str(tmp_path / "fresh")})
    table_spec = "window_metrics", schemas.WINDOW_METRICS
    assert_same_rows(stored(*table_spec), stored(*table_spec, "fresh"))
    with pytest.raises(ValueError, match="have changed"):
        run(job, topic_messages=[*messages[:3], messages[3] | {"msg_value": b"other"}])


def test_republish_sends_only_new_events_and_new_duplicates(run):
    run(ingest.publish_transactions, transactions=BASELINE_PAYMENTS)
    for _ in range(2):
        published_df = run(
            ingest.publish_transactions,
            transactions=[*BASELINE_PAYMENTS, BASELINE_PAYMENTS[0], OUTLIER_PAYMENT],
        )
        assert sorted(collect_column(published_df, "amount")) == [
            10.0,
            10.0,
            20.0,
            30.0,
            100.0,
        ]


def test_evaluation_ignores_flags_from_previous_runs(run):
    for threshold, expected_tp in [(3, 1), (50, 0), (3, 1)]:
        options = {"threshold": threshold}
        evaluation_df = run(
            evaluation.detector_evaluation,
            options,
            transactions=[*BASELINE_PAYMENTS, OUTLIER_PAYMENT],
        )
        assert collect_column(evaluation_df, "tp") == [expected_tp]


def test_expired_history_is_excluded_from_baselines_and_not_restored(run):
    now = 8 * DAY_SECONDS
    history = [make_revision(0, 3, 20.0, 10.0, user) for user in "ab"]
    history += [make_revision(DAY_SECONDS, 3, 20.0, 10.0, "c")]
    messages = [
        make_message(now - 600, 100.0, "a"),
        make_message(now + 600, 100.0, "b"),
        make_message(now + 600, 100.0, "c"),
    ]
    tables = {
        "window_metrics": history,
        "anomalies": [make_flag(0, "a", 4.0)],
        "topic_messages": assign_offsets(messages),
    }
    for _ in range(2):
        assert_same_rows(
            run(
                streams.processor_retention_cycle, {"now": timestamp_at(now)}, **tables
            ),
            [
                ("window_metrics", date(2024, 1, 2), 1, 1),
                ("window_metrics", date(2024, 1, 8), 30, 1),
                ("window_metrics", date(2024, 1, 9), 60, 2),
                ("anomalies", date(2024, 1, 8), 1, 1),
                ("anomalies", date(2024, 1, 9), 1, 1),
            ],
        )
