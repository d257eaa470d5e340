"""Test streaming queries with pane-based state. All users and payments are synthetic."""

from collections import Counter
from dataclasses import replace
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from spendwatch import schemas
from spendwatch.operators.messages import message_events
from spendwatch.plans import streams
from spendwatch.session import session_settings
from spendwatch.sources.topics import FolderTopic
from spendwatch.streaming import metrics
from spendwatch.streaming.drill import CrashingSink
from spendwatch.streaming.lateness import LatenessReport
from spendwatch.streaming.open_panes import OpenPaneStore
from spendwatch.streaming.results import ResultTables
from spendwatch.streaming.runtime import QueryGroup, StreamSettings
from tests.builders import (
    DAY_SECONDS,
    make_df,
    make_message,
    make_payment,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows, collect_column


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_stream_settings(folder):
    return StreamSettings(folder / "checkpoints", trigger=None)


def run_batches_and_read_log(
    folder, start_query, *batches, long_batches=True, through=lambda log: log
):
    """Restart the query for each batch and return the full metrics log."""
    topic = FolderTopic(folder / "topic")
    metrics_log = ResultTables.in_folder(folder).metrics
    settings = replace(make_stream_settings(folder), long_batches=long_batches)
    for batch in batches:
        topic.publish(make_df(folder.spark, batch, schemas.MESSAGES).coalesce(2))
        events_df = message_events(topic.stream())
        with QueryGroup(
            partial(
                start_query, events_df, "broker_time", through(metrics_log), settings
            )
        ) as queries:
            queries.wait()
    return metrics_log.read().select(*schemas.METRIC_COLUMNS, "last_arrival")


def assert_matches_state_store(folder, start_query):
    rng = Random(3)

    def generate_batch(start_second, end_second, arrival_second):
        seconds = [
            end_second,
            *(rng.uniform(start_second, end_second) for _ in range(60)),
        ]
        return [
            make_message(second, rng.uniform(1, 99), rng.choice("abc"), arrival_second)
            for second in seconds
        ]

    batches = [
        [],
        generate_batch(-400, 600, 1),
        generate_batch(100, 590, 2),
        generate_batch(300, 909.9995, 3),
    ]
    expected_df = run_batches_and_read_log(
        folder / "windows", start_query, *batches, long_batches=False
    )
    assert expected_df.count() > 300
    assert_same_rows(
        run_batches_and_read_log(folder / "panes", start_query, *batches), expected_df
    )


def read_open_panes(folder, query_name):
    assert not (folder / "checkpoints" / query_name / "state").exists()
    snapshots = OpenPaneStore(
        query_name, "broker_time", make_stream_settings(folder)
    ).snapshots
    return collect_rows(snapshots.read().select("user_id", "n"))


def test_pane_based_revisions_match_state_store(folder):
    assert_matches_state_store(folder, metrics.start_metrics)


def test_retried_batch_is_counted_once(folder):
    run_batches_and_read_log(folder, metrics.start_metrics, [make_message(0, 10.0)])
    make_crashing_sink = partial(CrashingSink, nth=1)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_batches_and_read_log(
            folder,
            metrics.start_metrics,
            [make_message(1, 20.0)],
            through=make_crashing_sink,
        )
    log_df = run_batches_and_read_log(
        folder, metrics.start_metrics, [], [make_message(2, 30.0)]
    )
    assert Counter(collect_column(log_df, "mean_amount")) == {
        10.0: 30,
        15.0: 30,
        20.0: 30,
    }


@pytest.mark.parametrize("at_first", [False, True])
def test_restarted_query_keeps_existing_state_backend(folder, at_first):
    run_batches_and_read_log(
        folder, metrics.start_metrics, [make_message(0, 10.0)], long_batches=at_first
    )
    log_df = run_batches_and_read_log(
        folder,
        metrics.start_metrics,
        [make_message(1, 20.0)],
        long_batches=not at_first,
    )
    assert Counter(collect_column(log_df, "mean_amount")) == {10.0: 30, 15.0: 30}


def test_replay_stores_one_row_per_open_pane_and_no_window_state(
    spark, tmp_path, folder
):
    payments = [
        make_payment(0, 10.0),
        make_payment(360, 1.0, "b"),
        make_payment(361, 2.0, "b"),
    ]
    data_dir = write_tables(tmp_path, transactions=payments)
    streams.replay_end_to_end(spark, data_dir, batches=1, output=(folder / "out").path)
    assert read_open_panes(folder / "out", "metrics") == [("b", 2)]


def test_pane_based_final_windows_match_state_store(folder):
    assert_matches_state_store(folder, metrics.start_final_metrics)


def test_pane_is_evicted_after_last_window_is_emitted(spark, tmp_path, folder):
    def collect_finalized_windows(*payments):
        data_dir = write_tables(tmp_path, transactions=payments)
        windows_df = streams.stream_finalized_windows(
            spark, data_dir, output=(folder / "out").path
        )
        return collect_rows(windows_df.select("user_id", "event_count", "mean_amount"))

    pre_epoch_second = -55 * 365 * DAY_SECONDS
    first_payment = make_payment(pre_epoch_second, 10.0)
    assert collect_finalized_windows(first_payment) == []
    assert read_open_panes(folder / "out", "final_metrics") == [("a", 1)]
    later_payments = make_payment(pre_epoch_second + 5, 20.0), make_payment(
        pre_epoch_second + 360, 1.0, "b"
    )
    assert (
        collect_finalized_windows(first_payment, *later_payments)
        == [("a", 2, 15.0)] * 30
    )
    assert read_open_panes(folder / "out", "final_metrics") == [("b", 1)]


def test_late_pane_updates_only_open_windows_and_expired_pane_is_dropped(
    spark, tmp_path, folder
):
    late_messages = [
        make_message(400, 1.0, arrived=900),
        make_message(100, 1.0, "lost", arrived=900),
    ]
    data_dir = write_tables(
        tmp_path,
        topic_messages=[make_message(600, 1.0), make_message(605, 1.0), *late_messages],
    )
    log_df = streams.stream_late_data(spark, data_dir, output=(folder / "out").path)
    assert Counter(collect_column(log_df, "event_count")) == {2: 30, 1: 6, 3: 10}
    assert sorted(read_open_panes(folder / "out", "audited")) == [("a", 1), ("a", 2)]
    report_df = LatenessReport(folder / "out").read().orderBy("batch_id")
    assert collect_column(report_df, "dropped_updates") == [0, 14 + 30]
