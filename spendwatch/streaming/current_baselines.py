"""Per-user baselines, materialized alongside the metrics log so scoring need not scan it."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame

from spendwatch.operators.revisions import current_baselines
from spendwatch.schemas import BASELINES
from spendwatch.session import limit_task_size
from spendwatch.sources.folders import Folder
from spendwatch.sources.tables import Sink
from spendwatch.sources.upserts import UpsertTable
from spendwatch.streaming.runtime import MicroBatch


class CurrentBaselines:
    """A materialized view of ``dedup_func`` over a metrics log, maintained by the log's writer.

    The log is fully scanned only on initialization and after part of it expires, so that existing
    rows serve as baselines and expired rows do not.
    """

    def __init__(
        self,
        log: Sink,
        folder: Folder,
        dedup_func: Callable[[DataFrame], DataFrame] = current_baselines,
    ) -> None:
        self._log = log
        self._folder = folder
        self._pick = dedup_func
        self._table: UpsertTable | None = None
        self._lock = Lock()

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the candidate baselines from before the writer's ``batch``, even on a retry."""
        return self._opened(batch).candidates(before=batch.number + 1)

    def now(self) -> DataFrame:
        """Return the current candidate baselines, for use by other queries."""
        return self._opened(None).candidates()

    def update(self, revisions: DataFrame, batch: MicroBatch) -> None:
        self._opened(batch).upsert(revisions, batch.number + 1)

    def outdated(self) -> list[Folder]:
        """Return tables that predate the last expiry, plus the current table's obsolete layers."""
        current = self._present_folder()
        table_folders = [self._folder / name for name in self._folder.names()]
        layers = UpsertTable(current, BASELINES, self._pick).outdated()
        return [
            folder for folder in table_folders if folder != current and current.exists()
        ] + layers

    def _present_folder(self) -> Folder:
        return self._folder / f"from-{self._log.kept_from() or 'start'}"

    def _opened(self, batch: MicroBatch | None) -> UpsertTable:
        """Get or create the table for the log's retained range. Version 0 is the initial load."""
        folder = self._present_folder()
        with self._lock:
            if self._table is None or self._table.folder != folder:
                table = UpsertTable(folder, BASELINES, self._pick)
                if not table.exists():
                    history = (
                        self._log.read_except(batch.label)
                        if batch
                        else self._log.read()
                    )
                    with limit_task_size(history):
                        table.upsert(history, 0)
                self._table = table
            return self._table
