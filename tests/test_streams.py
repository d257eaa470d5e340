"""Tests for the streaming queries. Most tests restart the query for every batch."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from spendwatch import schemas
from spendwatch.operators.baselines import LatestWindow
from spendwatch.operators.messages import message_events
from spendwatch.operators.panes import window_statistics
from spendwatch.operators.revisions import current_baselines, get_current_revisions
from spendwatch.plans.inputs import read_archived_events
from spendwatch.plans.streams import live_two_query_processor, replay_end_to_end
from spendwatch.session import session_settings
from spendwatch.sources.replay import Replay
from spendwatch.sources.tables import BatchLog
from spendwatch.sources.topics import FolderTopic
from spendwatch.sources.upserts import UpsertTable
from spendwatch.streaming import counters, landing, metrics, processor, stateful
from spendwatch.streaming.drill import CrashingSink
from spendwatch.streaming.lateness import LatenessReport
from spendwatch.streaming.patient import DeferredScorer
from spendwatch.streaming.results import ResultTables
from spendwatch.streaming.runtime import QueryGroup, StreamSettings, run_with_restarts
from tests import brute_force
from tests.builders import (
    DAY_SECONDS,
    timestamp_at,
    make_flag,
    make_df,
    make_message,
    generate_payments,
    make_raw_message,
    make_revision,
    seconds_since_origin,
)
from tests.compare import assert_same_rows, collect_rows, collect_column

# A baseline with a mean of 20 and a standard deviation of 10.
BASELINE_MESSAGES = [
    make_message(1, 10.0),
    make_message(2, 20.0),
    make_message(3, 30.0),
]


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def topic(folder):
    return FolderTopic(folder / "topic")


@pytest.fixture
def tables(folder):
    return ResultTables.in_folder(folder / "tables")


@pytest.fixture
def settings(folder):
    return StreamSettings(folder / "checkpoints", trigger=None)


def run_query(start_query, stream_df):
    with QueryGroup(lambda: start_query(stream_df)) as query_group:
        query_group.wait()
    return query_group.queries[0]


def feed(topic, start_query, *batches):
    """Publish each batch in turn and run the query to completion. Return the last query."""
    for batch in batches:
        topic.publish(make_df(topic.folder.spark, batch, schemas.MESSAGES).coalesce(2))
        query = run_query(start_query, topic.stream())
    return query


def read_state_store(settings, query_name):
    checkpoint = settings.checkpoints / query_name
    return checkpoint.spark.read.format("statestore").load(checkpoint.path)


def make_audited_logging_starter(tables, folder, settings):
    return lambda messages_df: processor.start_audited_logging(
        messages_df, tables, LatenessReport(folder), settings
    )


def test_late_event_updates_only_open_windows(topic, tables, settings, folder):
    for arrival, second in enumerate([600, 605, 400, 100]):
        feed(
            topic,
            make_audited_logging_starter(tables, folder, settings),
            [make_message(second, 1.0, arrived=arrival)],
        )
    assert Counter(
        collect_rows(tables.metrics.read().select("last_arrival", "event_count"))
    ) == {
        (timestamp_at(0), 1): 30,
        (timestamp_at(1), 2): 30,
        (timestamp_at(2), 1): 6,
        (timestamp_at(2), 3): 10,
    }
    report_df = LatenessReport(folder).read().orderBy("batch_id")
    assert collect_column(report_df, "dropped_updates") == [0, 0, 14, 30]
    assert collect_rows(report_df.select("late_events", "lost_events")) == [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_every_late_event_is_counted(
    spark, topic, tables, settings, folder, partitions
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        feed(
            topic,
            make_audited_logging_starter(tables, folder, settings),
            [make_message(600, 1.0)],
            [make_message(0, 1.0)] * 100,
        )
    report_df = LatenessReport(folder).read().where("batch_id = 1")
    assert collect_rows(
        report_df.select("watermark", "lost_events", "dropped_updates")
    ) == [(timestamp_at(540), 100, 3_000)]


def test_user_messages_stay_in_one_partition_before_windowing(
    spark, topic, tables, settings
):
    user_partitions = []

    class PartitionRecorder:
        def record(self, batch, events_df, settings):
            user_partitions.extend(
                collect_rows(events_df.selectExpr("user_id", "spark_partition_id()"))
            )

    messages = [
        make_message(second, 1.0, user) for second in range(40) for user in "abc"
    ]
    topic.publish(make_df(spark, messages, schemas.MESSAGES).coalesce(1))
    start_query = partial(
        processor.start_audited_logging, tables=tables, settings=settings
    )
    run_query(partial(start_query, report=PartitionRecorder()), topic.stream())
    assert sorted(Counter(user_partitions).values()) == [40, 40, 40]


def test_pre_epoch_events_are_not_late_in_first_batch(topic, tables, settings):
    pre_epoch_offset = -55 * 365 * DAY_SECONDS
    messages = [
        make_message(pre_epoch_offset + second, 10.0 * second)
        for second in (1, 2, 3, 10)
    ]
    feed(
        topic,
        partial(processor.start_stateful, tables=tables, settings=settings),
        messages,
    )
    assert sum(collect_column(tables.metrics.read(), "event_count")) == 30 * len(
        messages
    )
    assert collect_rows(tables.anomalies.read().select("event_time", "z_score")) == [
        (timestamp_at(pre_epoch_offset + 10), 8.0)
    ]


def test_finalized_windows_are_written_once_and_evicted_from_state(
    topic, tables, settings
):
    def start_query(messages_df):
        events_df = message_events(messages_df)
        return metrics.start_final_metrics(
            events_df, "broker_time", tables.metrics, settings
        )

    feed(topic, start_query, [make_message(0, 10.0)])
    assert tables.metrics.read().isEmpty()
    feed(topic, start_query, [make_message(5, 20.0), make_message(360, 1.0, "b")])
    metrics_df = tables.metrics.read().select("user_id", "event_count", "mean_amount")
    assert collect_rows(metrics_df) == [("a", 2, 15.0)] * 30
    assert read_state_store(settings, "final_metrics").count() == 30


def test_engine_scores_before_updating_baselines_and_recovers_from_crash(
    topic, tables, settings, folder
):
    failing_tables = replace(tables, anomalies=CrashingSink(tables.anomalies, nth=2))
    start_query = partial(
        processor.start_engine, tables=failing_tables, settings=settings
    )
    feed(topic, start_query, BASELINE_MESSAGES)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        feed(
            topic,
            start_query,
            [
                make_message(4, 100.0),
                make_message(4, 100.0, "new"),
                make_raw_message(b"{"),
            ],
        )
    run_query(start_query, topic.stream())

    assert collect_rows(tables.anomalies.read().select("user_id", "z_score")) == [
        ("a", 8.0)
    ]
    assert Counter(collect_column(tables.metrics.read(), "event_count")) == {
        3: 30,
        4: 30,
        1: 30,
    }
    assert collect_rows(tables.rejects.read().select("msg_value", "reason")) == [
        (b"{", "malformed")
    ]

    files = set(Path(folder.path, "tables").rglob("*.parquet"))
    feed(topic, start_query, [])
    assert set(Path(folder.path, "tables").rglob("*.parquet")) == files


def test_scoring_reloads_stored_metrics_for_each_batch(spark, topic, tables, settings):
    def start_query(messages_df):
        return processor.start_scoring(
            messages_df, tables.metrics.read, tables, settings
        )

    feed(topic, start_query, [make_message(10, 100.0)])
    metrics_df = make_df(
        spark, [make_revision(0, 3, 20.0, 10.0)], schemas.STREAMED_METRICS
    )
    tables.metrics.append(metrics_df, "by-hand")
    feed(topic, start_query, [make_message(-DAY_SECONDS, 110.0)])
    assert collect_column(tables.anomalies.read(), "z_score") == [9.0]


def test_engine_reads_each_message_once_and_upserts_only_affected_users(
    spark, topic, tables, settings
):
    history = [make_revision(0, 3, 20.0, 10.0, f"user {i}") for i in range(500)]
    tables.metrics.append(make_df(spark, history, schemas.STREAMED_METRICS), "history")
    start_query = partial(processor.start_engine, tables=tables, settings=settings)
    for user in ("user 1", "user 2", "user 3"):
        query = feed(topic, start_query, [make_message(600, 100.0, user)])
        assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    assert collect_column(tables.anomalies.read(), "z_score") == [8.0] * 3
    baselines_path = (settings.checkpoints / "engine" / "baselines").path
    assert (
        spark.read.parquet(baselines_path, recursiveFileLookup=True).count()
        == len(history) + 3
    )


def test_concurrent_queries_all_stop_when_one_fails(topic, tables, settings):
    failing_tables = replace(tables, metrics=CrashingSink(tables.metrics, nth=1))
    topic.publish(make_df(topic.folder.spark, BASELINE_MESSAGES, schemas.MESSAGES))
    processing_time_settings = replace(settings, trigger=timedelta(seconds=1))
    with pytest.raises(StreamingQueryException):
        with processor.start_side_by_side(
            topic.stream(), failing_tables, processing_time_settings
        ) as query_group:
            query_group.wait()
    assert not any(query.isActive for query in query_group.queries)


def test_every_flag_matches_a_stored_revision_regardless_of_query_order(
    spark, tiny_data, folder
):
    trigger = timedelta(seconds=1)
    flags_df = live_two_query_processor(
        spark, tiny_data, trigger=trigger, output=folder.path
    )
    revisions_df = ResultTables.in_folder(folder).metrics.read()
    stored_baselines = set(
        collect_rows(revisions_df.select("user_id", "mean_amount", "stddev_amount"))
    )
    rows = collect_rows(
        flags_df.select("user_id", "window_mean", "window_stddev", "amount", "z_score")
    )
    assert rows and not revisions_df.where("last_arrival IS NOT NULL").isEmpty()
    assert flags_df.dropDuplicates(schemas.ADDRESS_COLUMNS).count() == len(rows)
    for user, mean, stddev, amount, z_score in rows:
        assert (user, mean, stddev) in stored_baselines
        assert z_score == (amount - mean) / stddev and abs(z_score) > 3


def test_replay_matches_batch_statistics_and_is_idempotent(spark, tiny_data, folder):
    first_run_rows = collect_rows(
        replay_end_to_end(spark, tiny_data, output=folder.path)
    )
    files = set(Path(folder.path).rglob("*.parquet"))
    assert (
        collect_rows(replay_end_to_end(spark, tiny_data, output=folder.path))
        == first_run_rows
    )
    assert set(Path(folder.path).rglob("*.parquet")) == files
    actual_df = get_current_revisions(ResultTables.in_folder(folder).metrics.read())
    expected_df = window_statistics(read_archived_events(spark, tiny_data))
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_stateful_flags_do_not_depend_on_batch_boundaries(topic, tables, settings):
    events = generate_payments(Random(5), 400, "abcdef", seconds=200)
    events.sort(key=lambda event: event["event_time"])
    messages = [
        make_message(seconds_since_origin(e["event_time"]), e["amount"], e["user_id"])
        for e in events
    ]

    def start_query(messages_df):
        events_df = message_events(messages_df)
        policy = LatestWindow()
        return stateful.start_stateful_scoring(
            events_df, tables.anomalies, tables.late, policy, settings, flags_only=True
        )

    feed(topic, start_query, messages[:133], messages[133:136])
    with session_settings(topic.folder.spark, {"spark.sql.shuffle.partitions": "3"}):
        feed(topic, start_query, messages[136:])
    flags_df = tables.anomalies.read().select(*schemas.TRANSACTION_KEY, "z_score")
    assert_same_rows(flags_df, brute_force.flags(events, brute_force.newest_window))


def test_stateful_scoring_routes_late_events_to_late_table(topic, tables, settings):
    def start_query(messages_df):
        events_df = message_events(messages_df)
        policy = LatestWindow()
        return stateful.start_stateful_scoring(
            events_df, tables.anomalies, tables.late, policy, settings, flags_only=True
        )

    recent_messages = [make_message(second, 1.0) for second in range(950, 1_010, 10)]
    feed(
        topic,
        start_query,
        [*BASELINE_MESSAGES, *recent_messages],
        [make_message(939, 70.0), make_message(940, 100.0), make_message(0, 5.0, "b")],
    )
    assert collect_column(tables.anomalies.read(), "z_score") == [8.0]
    assert_same_rows(
        tables.late.read().select("amount", "reason"), [(70.0, "late"), (5.0, "late")]
    )


def test_idle_user_state_expires(topic, tables, settings, folder):
    scores_log = BatchLog(folder / "scores", stateful.SCORES, "event_time")
    week_seconds = 7 * DAY_SECONDS

    def start_query(messages_df):
        events_df = message_events(messages_df)
        policy = LatestWindow(max_age=timedelta(seconds=week_seconds))
        return stateful.start_stateful_scoring(
            events_df, scores_log, tables.late, policy, settings
        )

    first_batch = [
        make_message(0, 1.0, user) for user in ("in time", "too late", "gone")
    ]
    second_batch = [
        make_message(week_seconds, 1.0, "in time"),
        make_message(week_seconds + 600, 1.0, "too late"),
    ]
    feed(
        topic,
        start_query,
        first_batch,
        second_batch,
        [make_message(week_seconds + 601, 1.0, "new")],
    )
    assert collect_column(scores_log.read(), "user_id") == ["in time"]
    state_df = read_state_store(settings, "stateful_scoring").select(
        "value.groupState.*"
    )
    buckets = collect_column(state_df, "panes")
    users = {
        user
        for panes in buckets
        for user in pa.ipc.deserialize_pandas(panes)["user_id"]
    }
    assert users == {"in time", "too late", "new"}


def test_deferred_scoring_waits_for_out_of_order_events_and_rejects_late_ones(
    topic, tables, settings
):
    def start_query(messages_df):
        return DeferredScorer(tables, settings).start(messages_df)

    feed(topic, start_query, [*BASELINE_MESSAGES[:2], make_message(20, 100.0)])
    assert tables.anomalies.read().isEmpty()
    recent_messages = [
        make_message(1_000 + step, amount, "b")
        for step, amount in enumerate([1.0, 2.0, 3.0])
    ]
    query = feed(
        topic,
        start_query,
        [
            BASELINE_MESSAGES[2],
            make_message(-40, 5.0),
            *recent_messages,
            make_message(1_010, 9.0, "b"),
        ],
    )
    assert collect_column(tables.anomalies.read(), "z_score") == [8.0]
    assert collect_column(tables.rejects.read(), "reason") == ["late"]

    scorer = DeferredScorer(tables, settings)
    assert set(collect_column(scorer.panes.read(), "user_id")) == {"b"}
    for _ in range(2):
        scorer.flush(query)
    feed(topic, start_query, [make_message(2_000, 1.0)])
    assert sorted(collect_column(tables.anomalies.read(), "z_score")) == [7.0, 8.0]


def test_landing_deduplicates_by_first_arrival_and_evicts_expired_state(
    topic, tables, settings, folder
):
    landing_log = BatchLog(folder / "landed", schemas.TRANSACTIONS, "event_time")
    feed(
        topic,
        lambda messages_df: landing.start_landing(
            messages_df, landing_log, tables.rejects, settings
        ),
        [
            make_message(0, 0.0, arrived=9),
            make_message(0, 0.0, arrived=2),
            make_message(9_999, 1.0, arrived=590),
        ],
        [
            make_message(0, -0.0, arrived=600),
            make_message(0, 7.0, arrived=601),
            make_message(2_000, 2.0),
        ],
        [make_message(2_001, 3.0)],
    )
    assert_same_rows(
        landing_log.read().select("amount", "received_at"),
        [
            (0.0, timestamp_at(2)),
            (1.0, timestamp_at(590)),
            (2.0, timestamp_at(2_000)),
            (3.0, timestamp_at(2_001)),
        ],
    )
    assert collect_column(tables.rejects.read(), "reason") == ["too_old"]
    assert read_state_store(settings, "landing").count() == 3


def test_counters_count_distinct_users_across_batches_and_crash_recovery(
    spark, settings, folder
):
    rows = [make_flag(1, "a", 4.0), make_flag(2, "a", -6.0, written=DAY_SECONDS)]
    rows += [make_flag(3, "b", 5.0, written=DAY_SECONDS), make_flag(60, "a", 7.0)]
    flags_df = make_df(spark, rows, schemas.ANOMALIES)
    replay = Replay.by_period(
        flags_df, "inserted_at", timedelta(days=1), folder / "replay"
    )
    changelog = CrashingSink(
        BatchLog(folder / "changes", counters.COUNTERS, "minute_start"), nth=2
    )
    start_query = partial(counters.start_counters, changes=changelog, settings=settings)
    run_with_restarts(
        lambda: replay.play(lambda: run_query(start_query, replay.stream())), restarts=1
    )
    assert changelog.read().count() == 3
    assert_same_rows(
        counters.get_current_counters(changelog.read()),
        [(timestamp_at(0), 3, 2, 1.0, 5.0), (timestamp_at(60), 1, 1, 7.0, 7.0)],
    )


@pytest.mark.parametrize("horizon", [None, timedelta(hours=1)])
def test_hot_key_flags_are_deduplicated_before_stateful_operator(
    spark, settings, folder, horizon
):
    flags_df = make_df(
        spark,
        [make_flag(1, "a", 4.0)] * 5_000 + [make_flag(2, "b", 4.0)],
        schemas.ANOMALIES,
    )
    replay = Replay.by_period(
        flags_df, "inserted_at", timedelta(days=1), folder / "replay"
    )
    changelog = BatchLog(folder / "changes", counters.COUNTERS, "minute_start")
    start_query = partial(
        counters.start_counters, changes=changelog, settings=settings, horizon=horizon
    )
    replay.release_next()
    state_operators = (
        run_query(start_query, replay.stream()).recentProgress[0].stateOperators
    )
    assert (
        max(
            op.customMetrics.get("numDroppedDuplicateRows", 0) for op in state_operators
        )
        < 50
    )
    assert_same_rows(
        counters.get_current_counters(changelog.read()),
        [(timestamp_at(0), 5_001, 2, 4.0, 4.0)],
    )


def test_baseline_upsert_preserves_unmatched_users_and_ignores_stale_revisions(
    spark, settings, folder
):
    rows = [
        make_revision(10, 2, 1.0),
        make_revision(0, 1, 2.0, user="b"),
        make_revision(0, 1, 3.0, user="c"),
    ]
    rows += [make_revision(0, 9, 4.0, user=user, written=DAY_SECONDS) for user in "ab"]
    history_df = make_df(spark, rows, schemas.WINDOW_METRICS)
    replay = Replay.by_period(
        history_df, "inserted_at", timedelta(days=1), folder / "replay"
    )

    def start_query(revisions_df):
        table = UpsertTable(folder / "baselines", schemas.BASELINES, current_baselines)
        return processor.start_baseline_upsert(revisions_df, table, settings)

    replay.play(lambda: run_query(start_query, replay.stream()))
    baselines_df = UpsertTable(
        folder / "baselines", schemas.BASELINES, current_baselines
    ).read()
    assert_same_rows(
        baselines_df.select("user_id", "mean_amount"),
        [("a", 1.0), ("b", 4.0), ("c", 3.0)],
    )
