"""Jobs that replay recorded traffic through the streaming queries and return the stored results.

These are the production queries, reading from a replay source and configured for its long batches.
Tables, checkpoints and the replay position are all stored under ``output``, so rerunning a job with
the same folder resumes it and processes any data recorded since the previous run.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from spendwatch import schemas
from spendwatch.functions.clock import DAY, floor_time, to_utc
from spendwatch.operators.baselines import LatestWindow
from spendwatch.operators.messages import encode
from spendwatch.operators.revisions import (
    current_baselines,
    get_current_revisions,
    newest_window_rows,
)
from spendwatch.operators.serving import summary
from spendwatch.operators.validation import filter_valid_events
from spendwatch.plans.defaults import ARCHIVE_END, RESUMED_AT
from spendwatch.plans.inputs import read_archived_events
from spendwatch.session import limit_task_size
from spendwatch.settings import RETENTION, SUMMARY_LOOKBACK, TRIGGER_INTERVAL
from spendwatch.sources.datasets import Dataset
from spendwatch.sources.folders import Folder, ManagedFolder, resolve_job_folder
from spendwatch.sources.replay import Replay
from spendwatch.sources.retention import RetentionPolicy
from spendwatch.sources.tables import BatchLog
from spendwatch.sources.topics import FolderTopic
from spendwatch.sources.upserts import UpsertTable
from spendwatch.streaming import (
    counters,
    landing,
    metrics,
    patient,
    processor,
    stateful,
)
from spendwatch.streaming.drill import CrashingSink
from spendwatch.streaming.lateness import LatenessReport
from spendwatch.streaming.results import (
    ResultTables,
    create_late_event_log,
    create_reject_log,
)
from spendwatch.streaming.runtime import QueryGroup, StreamSettings, run_with_restarts

# Arrival-time span of each batch, for jobs whose results depend on batch boundaries.
BATCH_PERIOD = timedelta(minutes=15)

# Number of replay batches, for jobs whose results do not depend on batch boundaries.
BATCH_COUNT = 3

# Replays need no delay between batches.
IMMEDIATE_TRIGGER = timedelta(0)

_FLAG_COLUMNS = [*schemas.ADDRESS_COLUMNS, *schemas.ANOMALY_COLUMNS]


def _settings(
    folder: Folder, trigger: timedelta | None = IMMEDIATE_TRIGGER
) -> StreamSettings:
    return StreamSettings(folder / "checkpoints", trigger, long_batches=True)


def _with_expected_users(df: DataFrame, settings: StreamSettings) -> StreamSettings:
    return replace(
        settings, expected_users=df.agg(approx_count_distinct("user_id")).first()[0]
    )


def _build_topic_replay(data_dir: str, period: timedelta, folder: Folder) -> Replay:
    messages = Dataset(folder.spark, data_dir).messages()
    return Replay.by_period(messages, "broker_time", period, folder / "replay")


def _run_replay(
    replay: Replay, *query_factories: Callable[[DataFrame], StreamingQuery | QueryGroup]
) -> QueryGroup:
    """Start each factory's queries on the replay stream, process all of it, and stop them."""
    with QueryGroup(
        *(partial(start, replay.stream()) for start in query_factories)
    ) as query_group:
        replay.play(query_group.drain)
    return query_group


def _run_replay_with_restarts(
    replay: Replay,
    start: Callable[[DataFrame], StreamingQuery | QueryGroup],
    last_slice: float = math.inf,
) -> None:
    """Restart the queries for each replay slice. They must terminate once they have caught up."""

    def process_available() -> None:
        with QueryGroup(partial(start, replay.stream())) as query_group:
            query_group.wait()

    if replay.has_begun():
        process_available()
    while replay.release_next(last_slice):
        process_available()


def _load_history(dataset: Dataset, table_name: str, log: BatchLog) -> None:
    if not log.has("history"):
        history = dataset.table(table_name, schemas.RESULT_TABLES[table_name][0])
        missing_columns = {
            column: lit(None)
            for column in log.schema.names
            if column not in history.columns
        }
        with limit_task_size(history):
            log.append(history.withColumns(missing_columns), "history")


def _with_batch_start(log: DataFrame, period: timedelta) -> DataFrame:
    """Derive ``batch_start`` from ``last_arrival``, which falls in the batch that wrote the row."""
    return log.withColumn("batch_start", floor_time("last_arrival", period))


def stream_anomaly_engine(
    spark: SparkSession,
    data_dir: str,
    *,
    period: timedelta = BATCH_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Decode and score messages, store the anomalies and updated windows, and return anomalies."""
    folder = resolve_job_folder(spark, output, "engine")
    replay = _build_topic_replay(data_dir, period, folder)
    tables = ResultTables.in_folder(folder)
    _run_replay(
        replay,
        lambda messages: processor.start_engine(messages, tables, _settings(folder)),
    )
    return tables.anomalies.read().select(*_FLAG_COLUMNS)


def live_two_query_processor(
    spark: SparkSession,
    data_dir: str,
    *,
    trigger: timedelta = TRIGGER_INTERVAL,
    batches: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Run the metrics and scoring queries concurrently on a processing-time trigger.

    They share only the metrics table, which is seeded with the stored history. Both start on an
    empty topic that then receives the replayed messages. Returns the anomalies, which are
    nondeterministic because the queries race on each batch.
    """
    folder = resolve_job_folder(spark, output, "side-by-side")
    dataset = Dataset(spark, data_dir)
    tables = ResultTables.in_folder(folder)
    _load_history(dataset, "window_metrics", tables.metrics)
    replay = Replay.in_parts(
        dataset.messages(), "broker_time", batches, folder / "replay"
    )
    settings = _settings(folder, trigger)
    with processor.start_side_by_side(replay.stream(), tables, settings) as query_group:
        if replay.has_begun():
            query_group.drain()
        query_group.feed(replay.release_next)
    return tables.anomalies.read().select(*_FLAG_COLUMNS)


def live_five_minute_processor(
    spark: SparkSession,
    data_dir: str,
    *,
    period: timedelta = BATCH_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Rerun the five-minute processor as the topic grows and return each message's outcome.

    The ``outcome`` is derived from the stored results and is one of ``invalid``, ``late``,
    ``waiting`` (deferred to a later run), ``no_baseline``, ``flagged`` or ``normal``.
    """
    folder = resolve_job_folder(spark, output, "five-minute")
    tables = ResultTables.in_folder(folder)
    settings = _settings(folder, trigger=None)
    scores = BatchLog(folder / "scores", patient.SCORE_SCHEMA, "event_time")
    _run_replay_with_restarts(
        _build_topic_replay(data_dir, period, folder),
        lambda messages: processor.start_five_minute(
            messages, tables, settings, scores
        ),
    )
    return patient.DeferredScorer(tables, settings, scores).outcomes()


def processor_retention_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = RESUMED_AT,
    keep: timedelta = RETENTION,
    output: str | None = None,
) -> DataFrame:
    """Run the processor on its stored history, apply retention as of ``now``, and resume it.

    Expired date partitions are deleted if the job created the folder, but only soft-deleted in a
    caller-supplied ``output``. Returns the final row and user counts per table and date.
    """
    folder = resolve_job_folder(spark, output, "retention-cycle")
    dataset = Dataset(spark, data_dir)
    tables = ResultTables.in_folder(folder)
    settings = _settings(folder, trigger=None)
    logs = {"window_metrics": tables.metrics, "anomalies": tables.anomalies}
    for name, log in logs.items():
        _load_history(dataset, name, log)
    slice_index = (col("broker_time") >= lit(to_utc(now))).cast("int")
    replay = Replay(dataset.messages(), slice_index, folder / "replay")
    retention = RetentionPolicy(now, keep)
    start = partial(processor.start_engine, tables=tables, settings=settings)

    _run_replay_with_restarts(replay, start, last_slice=0)
    for log in logs.values():
        if isinstance(folder, ManagedFolder):
            retention.clean_up(log, folder)
        else:
            retention.expire(log)
    _run_replay_with_restarts(replay, start)

    table_dfs = (
        log.read().select(lit(name).alias("table_name"), schemas.DATE_COLUMN, "user_id")
        for name, log in logs.items()
    )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", schemas.DATE_COLUMN)
        .agg(
            count("*").alias("row_count"), count_distinct("user_id").alias("user_count")
        )
    )


def stream_window_metrics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate the topic backlog into a metrics log and return each window's latest revision."""
    folder = resolve_job_folder(spark, output, "metrics")
    tables = ResultTables.in_folder(folder)
    messages = Dataset(spark, data_dir).stream("topic_messages", schemas.MESSAGES)
    with processor.start_logging(
        messages, tables, _settings(folder, trigger=None)
    ) as query_group:
        query_group.wait()
    return get_current_revisions(tables.metrics.read()).select(*schemas.METRIC_COLUMNS)


def stream_anomaly_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCH_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Detect anomalies in the topic against every stored revision of each user's latest window.

    A second query streams the metrics table into an upsert table, so that scoring reads only
    those revisions.
    """
    folder = resolve_job_folder(spark, output, "scoring")
    dataset = Dataset(spark, data_dir)
    tables = ResultTables.in_folder(folder)
    settings = _settings(folder)
    baseline_table = UpsertTable(
        folder / "newest_revisions", schemas.BASELINES, newest_window_rows
    )
    revisions = dataset.stream("window_metrics", schemas.WINDOW_METRICS)
    with QueryGroup(
        lambda: processor.start_baseline_upsert(revisions, baseline_table, settings)
    ) as upsert_group:

        def load_latest_baselines() -> DataFrame:
            upsert_group.drain()
            return baseline_table.candidates()

        _run_replay(
            Replay.in_parts(
                dataset.messages(), "broker_time", batches, folder / "replay"
            ),
            lambda messages: processor.start_scoring(
                messages, load_latest_baselines, tables, settings, every_revision=True
            ),
        )
    return tables.anomalies.read().select(*_FLAG_COLUMNS)


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    *,
    period: timedelta = BATCH_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Return the full revision log, counting data dropped by the watermark in ``lateness``."""
    folder = resolve_job_folder(spark, output, "late-data")
    replay = _build_topic_replay(data_dir, period, folder)
    tables = ResultTables.in_folder(folder)
    report = LatenessReport(folder)
    settings = _settings(folder)
    _run_replay(
        replay,
        lambda messages: processor.start_audited_logging(
            messages, tables, report, settings
        ),
    )
    log = _with_batch_start(tables.metrics.read(), period)
    return log.select("batch_start", *schemas.METRIC_COLUMNS)


def stream_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    period: timedelta = BATCH_PERIOD,
    crash_after: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Test recovery by crashing the metrics stream after a write and restarting it.

    Returns metrics log totals per batch and user, which match those of an uninterrupted run.
    """
    folder = resolve_job_folder(spark, output, "recovery")
    replay = _build_topic_replay(data_dir, period, folder)
    tables = ResultTables.in_folder(folder)
    crashing_tables = replace(tables, metrics=CrashingSink(tables.metrics, crash_after))
    start = partial(
        processor.start_logging, tables=crashing_tables, settings=_settings(folder)
    )
    run_with_restarts(lambda: _run_replay(replay, start), restarts=1)
    return (
        _with_batch_start(tables.metrics.read(), period)
        .groupBy("batch_start", "user_id")
        .agg(
            count("*").alias("revision_count"),
            F.sum("event_count").alias("event_count_sum"),
        )
    )


def stream_finalized_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    period: timedelta = DAY,
    output: str | None = None,
) -> DataFrame:
    """Stream the archive and write each window once, when the watermark finalizes it."""
    folder = resolve_job_folder(spark, output, "final-metrics")
    dataset = Dataset(spark, data_dir)
    log = ResultTables.in_folder(folder).metrics
    settings = _settings(folder)
    archive = dataset.transactions().select(*schemas.TRANSACTION_KEY, "received_at")
    _run_replay(
        Replay.by_period(archive, "received_at", period, folder / "replay"),
        lambda df: metrics.start_final_metrics(
            filter_valid_events(df), "received_at", log, settings
        ),
    )
    return log.read().select(*schemas.METRIC_COLUMNS)


def stream_stateful_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age: timedelta = RETENTION,
    batches: int = BATCH_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Stream the archive in event-time order and score it against baselines in the state store."""
    folder = resolve_job_folder(spark, output, "stateful")
    dataset = Dataset(spark, data_dir)
    scores = BatchLog(folder / "scores", stateful.SCORES, "event_time")
    archive = dataset.transactions().select(*schemas.TRANSACTION_KEY)
    policy = LatestWindow(max_age=max_age)
    settings = _with_expected_users(archive, _settings(folder))
    _run_replay(
        Replay.in_parts(archive, "event_time", batches, folder / "replay"),
        lambda df: stateful.start_stateful_scoring(
            filter_valid_events(df),
            scores,
            create_late_event_log(folder),
            policy,
            settings,
        ),
    )
    return scores.read().select(*stateful.SCORES.names)


def stream_closed_window_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    period: timedelta = BATCH_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Detect anomalies against complete five-minute windows, waiting for out-of-order events."""
    folder = resolve_job_folder(spark, output, "closed-window")
    tables = ResultTables.in_folder(folder)
    scorer = patient.DeferredScorer(tables, _settings(folder))
    stopped_group = _run_replay(
        _build_topic_replay(data_dir, period, folder), scorer.start
    )
    scorer.flush(*stopped_group.queries)
    return tables.anomalies.read().select(*_FLAG_COLUMNS)


def stream_dedupe_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCH_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Ingest the topic into a transaction table, deduplicating redelivered messages."""
    folder = resolve_job_folder(spark, output, "landing")
    dataset = Dataset(spark, data_dir)
    landing_table = BatchLog(
        folder / "transactions", schemas.TRANSACTIONS, "event_time"
    )
    rejects = create_reject_log(folder)
    settings = _settings(folder)
    _run_replay(
        Replay.in_parts(dataset.messages(), "broker_time", batches, folder / "replay"),
        lambda messages: landing.start_landing(
            messages, landing_table, rejects, settings
        ),
    )
    return landing_table.read().select(
        *schemas.TRANSACTION_KEY, col("received_at").alias("first_broker_time")
    )


def stream_baseline_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCH_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Stream the metrics log and upsert each user's current baseline into a small table."""
    folder = resolve_job_folder(spark, output, "baselines")
    table = UpsertTable(folder / "baselines", schemas.BASELINES, current_baselines)
    log = Dataset(spark, data_dir).metrics().select(*schemas.BASELINES.names)
    _run_replay(
        Replay.in_parts(log, "inserted_at", batches, folder / "replay"),
        lambda revisions: processor.start_baseline_upsert(
            revisions, table, _settings(folder)
        ),
    )
    return table.read()


def stream_anomaly_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCH_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Stream the stored anomalies into per-minute counters and return their final values."""
    folder = resolve_job_folder(spark, output, "counters")
    dataset = Dataset(spark, data_dir)
    stored_anomalies = dataset.anomalies().select(
        "event_time", "user_id", "z_score", "inserted_at"
    )
    counter_log = BatchLog(
        folder / "minute_counters", counters.COUNTERS, "minute_start"
    )
    _run_replay(
        Replay.in_parts(stored_anomalies, "inserted_at", batches, folder / "replay"),
        lambda anomalies: counters.start_counters(
            anomalies, counter_log, _settings(folder)
        ),
    )
    return counters.get_current_counters(counter_log.read())


def replay_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = ARCHIVE_END,
    minutes: int = SUMMARY_LOOKBACK.most,
    batches: int = BATCH_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Publish the archive, stream it into both result tables, and return the anomaly summary."""
    folder = resolve_job_folder(spark, output, "end-to-end")
    events = read_archived_events(spark, data_dir)
    tables = ResultTables.in_folder(folder)
    settings = _with_expected_users(events, _settings(folder))
    decoded_topic = FolderTopic(folder / "events", schemas.STREAMED_TRANSACTIONS)
    _run_replay(
        Replay.in_parts(encode(events), "broker_time", batches, folder / "topic"),
        lambda messages: landing.start_decoding(
            messages, decoded_topic, tables.rejects, settings
        ),
        lambda _: metrics.start_metrics(
            decoded_topic.stream(), "received_at", tables.metrics, settings
        ),
        lambda _: stateful.start_stateful_scoring(
            decoded_topic.stream(),
            tables.anomalies,
            tables.late,
            LatestWindow(),
            settings,
            flags_only=True,
        ),
    )
    return summary(tables.anomalies.read(), now, minutes)
