"""Date-partitioned Parquet tables with idempotent writes."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    desc,
    input_file_name,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType, StructField, StructType

from spendwatch.functions.clock import DAY, to_utc, interval_index, utc_date
from spendwatch.schemas import DATE_COLUMN
from spendwatch.session import session_settings
from spendwatch.sources.folders import PARQUET_SETTINGS, Folder, ManagedFolder

SCHEMA_FILE = "_schema.json"

_DATE_PREFIX = f"{DATE_COLUMN}="
_SLOT_PREFIX = "slot="
_LOG_COLUMNS = ["slot", "batch"]
_SLOT_DURATION = timedelta(minutes=5)
_COMMIT_MARKERS_DIR = "_batches"

# Tombstone marker: a date partition containing this entry is soft-deleted and hidden from readers.
_RETIRED_DIR = "_retired"


class Sink(Protocol):
    """A table that a stream can append micro-batches to."""

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` under the given batch ID."""

    def read(self, start: datetime | None = None) -> DataFrame:
        """Read all rows, or only those with a timestamp at or after ``start``."""

    def read_except(self, batch_id: str) -> DataFrame:
        """Read all rows except those written by an earlier attempt at this batch."""

    def kept_from(self) -> str | None:
        """Return the retention cutoff as an ISO date, or ``None`` if no rows have expired."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def add_inserted_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add an ``inserted_at`` column with the write timestamp."""
    return df.withColumn(
        "inserted_at", lit(to_utc(now)) if now else current_timestamp()
    )


def filter_since(df: DataFrame, time_column: str, start: datetime) -> DataFrame:
    """Filter to rows at or after ``start``, pruning earlier date partitions where possible."""
    start = to_utc(start)
    if DATE_COLUMN in df.columns:
        df = df.where(col(DATE_COLUMN) >= start.date())
    return df.where(col(time_column) >= lit(start))


def filter_by_days(df: DataFrame, days: Collection[int]) -> DataFrame:
    """Filter to the given epoch days, pruning all other date partitions."""
    return df.where(unix_date(DATE_COLUMN).isin(list(days)))


def collect_epoch_days(df: DataFrame) -> list[int]:
    """Collect the distinct UTC dates in the first column of ``df`` as epoch days."""
    return [
        day for (day,) in df.select(interval_index(df[0], DAY)).distinct().collect()
    ]


def to_epoch_day(iso_date: str) -> int:
    """Convert to days since the epoch. Producer timestamps can exceed Python's date range."""
    return int(np.datetime64(iso_date, "D").astype(int))


def compute_checksums(df: DataFrame, key: str) -> dict[str, str]:
    """Compute an order-independent checksum of the rows for each value of the ``key`` column."""
    total = F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))
    checksums = df.groupBy(col(key).cast("string")).agg(
        F.hex(xxhash64(count("*"), total))
    )
    return dict(checksums.collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A time series table partitioned by the UTC date of ``time_column``.

    Each file is sorted by user, then by time descending. Lookback queries prune date partitions,
    and lookups by user skip row groups and pages using their min/max statistics.
    """

    folder: Folder
    schema: StructType
    time_column: str

    def create_if_missing(self) -> None:
        """Create an empty table, or check that the existing table has the same schema."""
        schema_file = self.folder / SCHEMA_FILE
        if not schema_file.exists():
            schema_file.write_text(self.schema.json())
        elif schema_file.read_text() != self.schema.json():
            raise ValueError(f"{self.folder.path} holds a table with another schema")

    def read(self, start: datetime | None = None) -> DataFrame:
        """Read rows since ``start``, including the date column. An unwritten table reads as empty.

        Files are listed only for partitions that can contain matching rows, so the cost of a
        lookback query does not grow with the table's history.
        """
        spark = self.folder.spark
        partitions = self.date_folders()
        if start is None:
            folders = list(partitions.values())
        else:
            start = to_utc(start)
            min_day = to_epoch_day(start.date().isoformat())
            folders = [folder for day, folder in partitions.items() if day > min_day]
            folders += (
                _list_partitions_since(partitions[min_day], start)
                if min_day in partitions
                else []
            )
        schema = StructType([*self.schema.fields, StructField(DATE_COLUMN, DateType())])
        if not folders:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        df = reader.parquet(*(folder.path for folder in folders)).drop(*_LOG_COLUMNS)
        return df if start is None else filter_since(df, self.time_column, start)

    def has_dates(self) -> bool:
        """Return whether the folder contains any date partitions."""
        return bool(self._dates())

    def date_folders(self) -> dict[int, Folder]:
        """Return the folders of active date partitions, keyed by epoch day."""
        return {
            day: path
            for day, path in self._dates().items()
            if not (path / _RETIRED_DIR).exists()
        }

    def retired_folders(self) -> list[Folder]:
        """Return the folders of soft-deleted partitions, which their owner can safely remove."""
        return [
            folder
            for folder in self._dates().values()
            if (folder / _RETIRED_DIR).exists()
        ]

    def retire(self, days: Iterable[int]) -> None:
        """Soft-delete the partitions for the given epoch days. No files are removed."""
        partitions = self.date_folders()
        for day in partitions.keys() & days:
            (partitions[day] / _RETIRED_DIR).create()

    def expire_before(self, iso_date: str) -> None:
        """Soft-delete partitions before ``iso_date`` and record the cutoff for downstream use."""
        if expired_days := [
            day for day in self._dates() if day < to_epoch_day(iso_date)
        ]:
            self.retire(expired_days)
            (self.folder / "_kept_from" / iso_date).create()

    def kept_from(self) -> str | None:
        return max((self.folder / "_kept_from").names(), default=None)

    def _dates(self) -> dict[int, Folder]:
        names = [name for name in self.folder.names() if name.startswith(_DATE_PREFIX)]
        paths = {name.removeprefix(_DATE_PREFIX): self.folder / name for name in names}
        # Spark writes null dates to __HIVE_DEFAULT_PARTITION__. Treat it as the oldest partition.
        return {
            to_epoch_day("NaT" if date[0] == "_" else date): path
            for date, path in paths.items()
        }

    def _dated(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumn(
            DATE_COLUMN, utc_date(self.time_column)
        )

    def _row_order(self) -> list:
        user_columns = ["user_id"] if "user_id" in self.schema.names else []
        return [*user_columns, desc(self.time_column)]


def _list_partitions_since(date_dir: Folder, start: datetime) -> list[Folder]:
    """List the folders in ``start``'s date partition that can contain rows since ``start``."""
    slots = [name for name in date_dir.names() if name.startswith(_SLOT_PREFIX)]
    min_slot = timedelta(hours=start.hour, minutes=start.minute) // _SLOT_DURATION
    paths = [
        date_dir / name
        for name in slots
        if int(name.removeprefix(_SLOT_PREFIX)) >= min_slot
    ]
    return paths if slots else [date_dir]


class DatedTable(PartitionedTable):
    """A table that batch jobs write using dynamic partition overwrite."""

    def write(
        self,
        df: DataFrame,
        *,
        covering: DataFrame | Collection[int] = (),
        cluster: bool = False,
    ) -> None:
        """Overwrite the date partitions present in ``df`` or specified by ``covering``.

        ``covering`` is a collection of epoch days or a single-column DataFrame of the timestamps
        processed. Covered partitions that receive no rows are soft-deleted. Partitions in neither
        ``df`` nor ``covering`` are unchanged.

        With ``cluster``, rows are first range-partitioned by date, user and time. Each file then
        covers a narrow range of users, and a skewed date, user or timestamp is split across many
        files. Shuffle output is already distributed and can skip this step.
        """
        dated_df = self._dated(df)
        existing = self.date_folders()
        files_before = {day: folder.names() for day, folder in existing.items()}
        if cluster:
            dated_df = (
                dated_df.withColumn("_task", spark_partition_id())
                .repartitionByRange(DATE_COLUMN, *self._row_order(), "_task")
                .drop("_task")
            )
        with session_settings(df.sparkSession, PARQUET_SETTINGS):
            (
                dated_df.sortWithinPartitions(DATE_COLUMN, *self._row_order())
                .write.partitionBy(DATE_COLUMN)
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.folder.path, mode="overwrite")
            )
        if unwritten := {
            day for day in existing if existing[day].names() == files_before[day]
        }:
            covered = (
                collect_epoch_days(covering)
                if isinstance(covering, DataFrame)
                else covering
            )
            self.retire(unwritten.intersection(covered))

    def refresh(
        self, source_df: DataFrame, build_fn: Callable[[list[int]], DataFrame]
    ) -> None:
        """Rebuild only the partitions whose source rows have changed since the last refresh.

        ``source_df`` contains the upstream rows, each with the ``day`` it affects. ``build_fn``
        takes a list of epoch days and must return at least the rows for those days. Source
        checksums are saved last, so a failed refresh is safe to retry.
        """
        checksum_dir = self.folder / "_sources"
        versions = [name for name in checksum_dir.names() if name.isdigit()]
        previous = (
            json.loads((checksum_dir / versions[-1]).read_text()) if versions else {}
        )
        current = compute_checksums(source_df, "day")
        if days := sorted({int(day) for day, _ in previous.items() ^ current.items()}):
            self.write(filter_by_days(self._dated(build_fn(days)), days), covering=days)
            (checksum_dir / f"{len(versions):09d}").write_text(json.dumps(current))


class BatchLog(PartitionedTable):
    """An append-only streaming sink with exactly-once semantics.

    Each batch is written to a staging folder and then moved into place, one date at a time. The
    staging folder remains as a commit marker, so a retried batch only completes pending moves.
    Within a date, batches are partitioned by the five-minute slot of their latest row, so lookback
    queries prune earlier slots. An empty batch produces no data files.
    """

    def append(self, df: DataFrame, batch_id: str) -> None:
        markers_dir = self.folder / _COMMIT_MARKERS_DIR
        staging_dir = markers_dir / batch_id
        if staging_dir.exists():
            # Force evaluation: a query's state only advances if every batch is computed.
            df.write.save(format="noop", mode="append")
        else:
            sorted_df = self._dated(df).sortWithinPartitions(
                DATE_COLUMN, *self._row_order()
            )
            temp_dir = ManagedFolder(markers_dir, "_draft")
            temp_dir.write_rows(sorted_df, DATE_COLUMN)
            temp_dir.move_to(staging_dir)
        for date, slot in self._last_slots(staging_dir).items():
            slot_dir = self.folder / f"{_DATE_PREFIX}{date}" / f"{_SLOT_PREFIX}{slot}"
            slot_dir.create()
            (staging_dir / f"{_DATE_PREFIX}{date}").move_to(
                slot_dir / f"batch={batch_id}"
            )

    def has(self, batch_id: str) -> bool:
        """Return whether a batch is fully committed, even if it was empty."""
        commit_marker = self.folder / _COMMIT_MARKERS_DIR / batch_id
        return commit_marker.exists() and not commit_marker.names()

    def batches(self) -> list[str]:
        return list(filter(self.has, (self.folder / _COMMIT_MARKERS_DIR).names()))

    def read_except(self, batch_id: str) -> DataFrame:
        return self.read().where(~input_file_name().contains(f"/batch={batch_id}/"))

    def _last_slots(self, staging_dir: Folder) -> dict[str, int]:
        """Return the slot of the latest row for each date that is still staged."""
        if not staging_dir.names():
            return {}
        schema = f"{self.time_column} timestamp, {DATE_COLUMN} string"
        staged_df = staging_dir.spark.read.schema(schema).parquet(staging_dir.path)
        slot = pmod(
            interval_index(F.max(self.time_column), _SLOT_DURATION),
            lit(DAY // _SLOT_DURATION),
        )
        latest_slots = staged_df.groupBy(DATE_COLUMN).agg(slot).collect()
        return {
            date or "__HIVE_DEFAULT_PARTITION__": slot or 0
            for date, slot in latest_slots
        }


def write_by_date(
    df: DataFrame,
    folder: Folder,
    time_column: str,
    covering: DataFrame | Collection[int] = (),
) -> DataFrame:
    """Write ``df`` to a `DatedTable` and return the table's full contents."""
    table = DatedTable(folder, df.drop(DATE_COLUMN).schema, time_column)
    table.write(df, covering=covering)
    return table.read().drop(DATE_COLUMN)
