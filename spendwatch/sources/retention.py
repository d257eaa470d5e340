"""Data retention: filter expired rows on read and delete them by date partition."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from spendwatch.functions.clock import to_utc
from spendwatch.settings import RETENTION
from spendwatch.sources.folders import Folder, ManagedFolder
from spendwatch.sources.tables import PartitionedTable


@dataclass(frozen=True)
class RetentionPolicy:
    """Retains rows whose timestamp is at or after ``now - keep``."""

    now: datetime
    keep: timedelta = RETENTION

    @property
    def cutoff(self) -> datetime:
        return to_utc(self.now) - self.keep

    def visible(self, table: PartitionedTable) -> DataFrame:
        """Return the rows within the retention period."""
        return table.read(self.cutoff)

    def expire(self, table: PartitionedTable) -> list[Folder]:
        """Soft-delete date partitions entirely before the cutoff, without scanning any data.

        Returns the folders of all soft-deleted partitions.
        """
        table.expire_before(self.cutoff.date().isoformat())
        return table.retired_folders()

    def clean_up(self, table: PartitionedTable, managed_folder: ManagedFolder) -> None:
        """Expire and delete old partitions of a table this run wrote under ``managed_folder``."""
        for folder in self.expire(table):
            managed_folder.remove(folder)
