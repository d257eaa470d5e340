"""Output tables of the streaming processor."""

from __future__ import annotations

from dataclasses import dataclass

from spendwatch import schemas
from spendwatch.sources.database import Database
from spendwatch.sources.folders import Folder
from spendwatch.sources.tables import SCHEMA_FILE, BatchLog, Sink


@dataclass(frozen=True)
class ResultTables:
    """Sinks for window metrics, anomalies, rejected messages and events too late to be scored."""

    metrics: Sink
    anomalies: Sink
    rejects: Sink
    late: Sink

    @classmethod
    def in_folder(cls, folder: Folder) -> ResultTables:
        """Return date-partitioned Parquet tables with exactly-once writes, creating them if missing."""
        metrics = BatchLog(
            folder / "window_metrics", schemas.STREAMED_METRICS, "window_start"
        )
        anomalies = BatchLog(
            folder / "anomalies", schemas.STREAMED_ANOMALIES, "event_time"
        )
        metrics.create_if_missing()
        anomalies.create_if_missing()
        return cls(
            metrics, anomalies, create_reject_log(folder), create_late_event_log(folder)
        )

    @classmethod
    def found_in(cls, folder: Folder) -> ResultTables:
        """Open a processor's existing Parquet tables. Raise ``ValueError`` if the folder lacks them."""
        if not all(
            (folder / name / SCHEMA_FILE).exists() for name in schemas.RESULT_TABLES
        ):
            raise ValueError(f"{folder.path} does not hold a processor's tables")
        return cls.in_folder(folder)

    @classmethod
    def in_database(cls, database: Database, folder: Folder) -> ResultTables:
        """Return database tables, creating and indexing them if missing. Rejects go to ``folder``."""
        metrics = database.table(
            "window_metrics", schemas.WINDOW_METRICS, "window_start"
        )
        anomalies = database.table("anomalies", schemas.ANOMALIES, "event_time")
        metrics.create_if_missing()
        anomalies.create_if_missing()
        return cls(
            metrics, anomalies, create_reject_log(folder), create_late_event_log(folder)
        )


def create_reject_log(folder: Folder) -> BatchLog:
    """Return the log of rejected messages, with their raw bytes and rejection reason."""
    return BatchLog(folder / "rejects", schemas.REJECTED_MESSAGES, "broker_time")


def create_late_event_log(folder: Folder) -> BatchLog:
    """Return the log of events whose baseline the stateful scorer had evicted, with the reason."""
    return BatchLog(folder / "late_events", schemas.LATE_EVENTS, "event_time")
