"""Replay a historical table as a stream, one time slice per micro-batch."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, percentile_approx, unix_micros, when

from spendwatch.functions.clock import interval_index
from spendwatch.operators.differences import (
    diff_row_counts,
    added_rows,
    has_removed_rows,
)
from spendwatch.sources.folders import Folder, ManagedFolder, scratch_tables

_SLICE_COLUMN = "slice"
_FILES_PER_CORE = 8
_MIN_ROWS_PER_FILE = 5_000


def _rows_per_file(df: DataFrame) -> int:
    """Return a per-file row limit that lets all cores read a slice, even if few tasks wrote it."""
    num_files = _FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return max(df.count() // num_files, _MIN_ROWS_PER_FILE)


class Replay:
    """Partitions a table into slices and releases them to a stream one at a time.

    All slices are staged in one parallel job, each as multiple files. Releasing a slice atomically
    renames its folder into the stream's input folder. Progress is tracked by the folder layout, so
    a new `Replay` on the same folder resumes where the previous one stopped.

    Rows added to the source since the previous run are sliced and queued after the existing ones.
    If rows were updated or deleted, the streams cannot resume from their stored state and a
    ``ValueError`` is raised.
    """

    def __init__(self, df: DataFrame, slice_id: Column, folder: Folder) -> None:
        self._schema = df.schema
        self._held = folder / "held"
        self._inbox = folder / "inbox"
        self._inbox.create()
        if not self._held.names():
            self._hold(df, slice_id)
            return
        reader = folder.spark.read.schema(self._schema)
        existing_df = reader.parquet(
            self._held.path, self._inbox.path, recursiveFileLookup=True
        )
        with scratch_tables(folder.spark) as materialize:
            diff_df = materialize(diff_row_counts(df, existing_df))
            if has_removed_rows(diff_df):
                raise ValueError(
                    f"rows replayed in {folder.path} have changed: use a new output"
                )
            if not diff_df.isEmpty():
                self._hold(added_rows(diff_df), slice_id)

    def _hold(self, df: DataFrame, slice_id: Column) -> None:
        """Stage ``df`` as the next increment of the replay, partitioned by slice."""
        temp_dir = ManagedFolder(self._held, "_draft")
        sliced_df = df.withColumn(_SLICE_COLUMN, slice_id)
        temp_dir.write_rows(
            sliced_df, _SLICE_COLUMN, maxRecordsPerFile=_rows_per_file(df)
        )
        temp_dir.move_to(self._held / f"{len(self._held.names()):06d}")

    @classmethod
    def by_period(
        cls, df: DataFrame, time_column: str, period: timedelta, folder: Folder
    ) -> Replay:
        """Create a replay with one slice per epoch-aligned ``period`` of ``time_column``."""
        return cls(df, coalesce(interval_index(time_column, period), lit(0)), folder)

    @classmethod
    def in_parts(
        cls, df: DataFrame, time_column: str, num_slices: int, folder: Folder
    ) -> Replay:
        """Create a replay with slices of roughly equal size, ordered by ``time_column``."""
        time_micros = unix_micros(time_column)
        percentiles = [i / num_slices for i in range(1, num_slices + 1)]
        bounds = (
            df.agg(percentile_approx(time_micros, percentiles, 100)).first()[0] or []
        )
        exceeds_bound = [
            when(time_micros > bound, 1).otherwise(0) for bound in bounds[:-1]
        ]
        return cls(df, sum(exceeds_bound, lit(0)), folder)

    def stream(self) -> DataFrame:
        """Return a stream of the released rows. Multiple queries can read it."""
        reader = self._inbox.spark.readStream.schema(self._schema)
        return reader.parquet(self._inbox.path, recursiveFileLookup=True)

    def has_begun(self) -> bool:
        """Return whether any slice has been released, by this run or an earlier one."""
        return bool(self._inbox.names())

    def release_next(self, max_slice_id: float = math.inf) -> bool:
        """Release the oldest staged slice up to ``max_slice_id``. Return False if there is none."""
        for increment in self._held.names():
            staged = self._held / increment
            slice_ids = [
                int(name.removeprefix(f"{_SLICE_COLUMN}=")) for name in staged.names()
            ]
            if slice_ids and (min_id := min(slice_ids)) <= max_slice_id:
                (staged / f"{_SLICE_COLUMN}={min_id}").move_to(
                    self._inbox / f"{increment}-{min_id}"
                )
                return True
        return False

    def play(self, drain: Callable[[], None]) -> None:
        """Release all slices. ``drain`` must block until all available data is processed."""
        drain()
        while self.release_next():
            drain()
