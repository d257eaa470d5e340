"""The streaming processor: computes window metrics and flags anomalies from one topic.

`SCORING_MODES` lists the available modes. `start_engine` does both in one query and is
deterministic. `start_side_by_side` runs two queries coupled only through the stored metrics, so
either can be stopped, scaled or replaced independently, at the cost of a race condition.
`start_five_minute` and `start_stateful` derive baselines from events and never read stored metrics.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendwatch.functions.scores import MERGE_MARGIN
from spendwatch.operators.baselines import LatestWindow
from spendwatch.operators.messages import (
    decode,
    decoded_events,
    message_events,
    drop_accepted_payloads,
)
from spendwatch.operators.revisions import current_baselines, newest_window_rows
from spendwatch.operators.stored_scoring import (
    flag_against_stored,
    score_against_stored,
)
from spendwatch.operators.validation import filter_rejected
from spendwatch.schemas import BASELINES
from spendwatch.session import cached
from spendwatch.settings import RETENTION
from spendwatch.sources.folders import Folder, write_concurrently
from spendwatch.sources.tables import Sink, conform_to_schema, add_inserted_at
from spendwatch.sources.upserts import UpsertTable
from spendwatch.streaming.current_baselines import CurrentBaselines
from spendwatch.streaming.landing import start_quarantine
from spendwatch.streaming.lateness import LatenessReport
from spendwatch.streaming.metrics import (
    aggregate_running_windows,
    start_metrics,
    start_window_query,
)
from spendwatch.streaming.open_panes import OpenPaneStore
from spendwatch.streaming.patient import DeferredScorer
from spendwatch.streaming.results import ResultTables
from spendwatch.streaming.runtime import (
    MicroBatch,
    QueryGroup,
    StreamSettings,
    share_via_shuffle,
    start_union_query,
    start_query,
)
from spendwatch.streaming.stateful import start_stateful_scoring


def _filter_to_batch_users(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Filter candidate baselines to the batch's users, to avoid sorting rows for other users."""
    users = events.select("user_id").distinct()
    return conform_to_schema(candidates, BASELINES).join(users, "user_id", "left_semi")


def _create_current_baselines(
    query_name: str,
    tables: ResultTables,
    settings: StreamSettings,
    select_baselines: Callable[[DataFrame], DataFrame] = current_baselines,
) -> CurrentBaselines:
    return CurrentBaselines(
        tables.metrics,
        settings.checkpoints / query_name / "baselines",
        select_baselines,
    )


def _start_windowed_query(
    name: str,
    messages: DataFrame,
    process_batch: Callable[[MicroBatch, DataFrame, DataFrame], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch, its updated windows and its decoded messages.

    Both DataFrames are cached. Each message is read and decoded once.
    """
    decoded = drop_accepted_payloads(decode(messages))
    pane_store = OpenPaneStore(name, "broker_time", settings)
    if not pane_store.in_use():
        shared = share_via_shuffle(decoded, "user_id")
        windows = aggregate_running_windows(
            decoded_events(shared), "broker_time", settings
        )
        return start_union_query(name, [windows, shared], process_batch, settings)

    def update_panes(batch: MicroBatch, batch_messages: DataFrame) -> None:
        def process_windows(windows: DataFrame) -> None:
            with cached(windows) as updated_windows:
                process_batch(batch, updated_windows, batch_messages)

        pane_store.advance(batch, decoded_events(batch_messages), process_windows)

    return start_union_query(name, [decoded], update_panes, settings)


def start_engine(
    messages: DataFrame, tables: ResultTables, settings: StreamSettings
) -> StreamingQuery:
    """Score each batch against the latest previously stored windows, then update the windows.

    A batch writes baselines only for its own users, and does not read the metrics log. A retried
    batch sees the same baselines as its first attempt.
    """
    baselines = _create_current_baselines("engine", tables, settings)

    def process_batch(
        batch: MicroBatch, updated_windows: DataFrame, batch_messages: DataFrame
    ) -> None:
        candidates = baselines.before(batch)
        revisions = add_inserted_at(updated_windows)

        def write_anomalies() -> None:
            events = decoded_events(batch_messages)
            threshold = settings.threshold * MERGE_MARGIN
            user_baselines = current_baselines(
                _filter_to_batch_users(candidates, events)
            )
            anomalies = score_against_stored(events, user_baselines, threshold).where(
                "flagged"
            )
            tables.anomalies.append(add_inserted_at(anomalies), batch.label)

        write_concurrently(
            batch_messages.sparkSession,
            write_anomalies,
            lambda: tables.metrics.append(revisions, batch.label),
            lambda: tables.rejects.append(filter_rejected(batch_messages), batch.label),
            lambda: baselines.update(revisions, batch),
        )

    return _start_windowed_query("engine", messages, process_batch, settings)


def start_five_minute(
    messages: DataFrame,
    tables: ResultTables,
    settings: StreamSettings,
    scores: Sink | None = None,
) -> QueryGroup:
    """Log updated windows and flag events against each user's last complete window."""
    return QueryGroup(
        lambda: start_metrics(
            message_events(messages), "broker_time", tables.metrics, settings
        ),
        lambda: DeferredScorer(tables, settings, scores).start(messages),
    )


def start_stateful(
    messages: DataFrame, tables: ResultTables, settings: StreamSettings
) -> QueryGroup:
    """Log updated windows and flag events against each user's previous pane in the state store."""
    policy = LatestWindow(settings.windows.slide, max_age=RETENTION)
    return QueryGroup(
        lambda: start_logging(messages, tables, settings),
        lambda: start_stateful_scoring(
            message_events(messages),
            tables.anomalies,
            tables.late,
            policy,
            settings,
            flags_only=True,
        ),
    )


def start_logging(
    messages: DataFrame, tables: ResultTables, settings: StreamSettings
) -> QueryGroup:
    """Log updated windows and quarantine invalid messages, without scoring."""
    return QueryGroup(
        lambda: start_metrics(
            message_events(messages), "broker_time", tables.metrics, settings
        ),
        lambda: start_quarantine(decode(messages), tables.rejects, settings),
    )


def start_audited_logging(
    messages: DataFrame,
    tables: ResultTables,
    report: LatenessReport,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a single-query variant of `start_logging` that also reports each batch's dropped late data."""

    def process_batch(
        batch: MicroBatch, updated_windows: DataFrame, batch_messages: DataFrame
    ) -> None:
        write_concurrently(
            batch_messages.sparkSession,
            lambda: tables.metrics.append(
                add_inserted_at(updated_windows), batch.label
            ),
            lambda: tables.rejects.append(filter_rejected(batch_messages), batch.label),
            lambda: report.record(batch, decoded_events(batch_messages), settings),
        )

    return _start_windowed_query("audited", messages, process_batch, settings)


def start_scoring(
    messages: DataFrame,
    read_metrics: Callable[[], DataFrame],
    tables: ResultTables,
    settings: StreamSettings,
    *,
    every_revision: bool = False,
    max_age: timedelta | None = None,
) -> StreamingQuery:
    """Flag anomalies in each batch against the rows ``read_metrics`` returns at processing time.

    For a large log, pass the candidates of the table maintained by `start_baseline_upsert`. With
    ``every_revision``, each stored row of a user's latest window is a separate baseline, so one
    event can be flagged several times.
    """
    select_baselines = newest_window_rows if every_revision else current_baselines

    def process_batch(batch: MicroBatch, batch_messages: DataFrame) -> None:
        def write_anomalies() -> None:
            events = decoded_events(batch_messages)
            baselines = select_baselines(_filter_to_batch_users(read_metrics(), events))
            anomalies = flag_against_stored(
                events, baselines, settings.threshold, max_age=max_age
            )
            tables.anomalies.append(add_inserted_at(anomalies), batch.label)

        write_concurrently(
            batch_messages.sparkSession,
            write_anomalies,
            lambda: tables.rejects.append(filter_rejected(batch_messages), batch.label),
        )

    decoded = drop_accepted_payloads(decode(messages))
    return start_union_query("scoring", [decoded], process_batch, settings)


def start_side_by_side(
    messages: DataFrame,
    tables: ResultTables,
    settings: StreamSettings,
    *,
    every_revision: bool = False,
) -> QueryGroup:
    """Start a metrics query and a scoring query on the same topic, each with its own checkpoint.

    The metrics query writes each user's latest window alongside the log, for scoring to read.
    Whether a batch is scored before or after its own metrics are written is nondeterministic.
    """
    select_baselines = newest_window_rows if every_revision else current_baselines
    baselines = _create_current_baselines("metrics", tables, settings, select_baselines)

    def write_metrics(batch: MicroBatch, windows: DataFrame) -> None:
        with cached(windows) as updated_windows:
            if updated_windows.count():
                revisions = add_inserted_at(updated_windows, datetime.now(UTC))
                baselines.update(revisions, batch)
                tables.metrics.append(revisions, batch.label)

    return QueryGroup(
        lambda: start_window_query(
            "metrics", message_events(messages), "broker_time", write_metrics, settings
        ),
        lambda: start_scoring(
            messages, baselines.now, tables, settings, every_revision=every_revision
        ),
    )


def start_baseline_upsert(
    revisions: DataFrame, baselines: UpsertTable, settings: StreamSettings
) -> StreamingQuery:
    """Upsert a stream of metric revisions into a table of per-user baselines."""
    return start_query(
        "baseline_upsert",
        conform_to_schema(revisions, BASELINES),
        lambda batch: baselines.upsert(batch.rows, batch.number),
        settings,
    )


def find_obsolete_state_folders(
    tables: ResultTables, settings: StreamSettings
) -> list[Folder]:
    """Return state folders that earlier runs left next to the checkpoints and are no longer read."""
    scorer = DeferredScorer(tables, settings)
    baselines = [
        _create_current_baselines(name, tables, settings)
        for name in ("engine", "metrics")
    ]
    windowed_queries = ("engine", "metrics", "audited", "final_metrics")
    pane_snapshots = [
        OpenPaneStore(name, "broker_time", settings).snapshots
        for name in windowed_queries
    ]
    state_stores = (scorer.waiting, scorer.panes, *baselines, *pane_snapshots)
    return [folder for store in state_stores for folder in store.outdated()]


# Entry points for the full processor, keyed by scoring mode.
SCORING_MODES = {
    "newest-window": start_engine,
    "five-minute": start_five_minute,
    "stateful": start_stateful,
    "side-by-side": start_side_by_side,
}
