"""Window statistics for batches whose time range far exceeds the window length.

Nearly all windows in such a batch open and close within it, and a round trip through the state
store costs several times more than computing them. Windows are therefore aggregated from panes, as
in a batch job, and the state is a snapshot of the panes that still belong to an open window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit
from pyspark.sql.types import StructType

from spendwatch.functions import moments
from spendwatch.functions.clock import interval_index
from spendwatch.operators.panes import (
    PANE_KEY,
    aggregate_windows,
    pane_summaries,
    window_bounds,
)
from spendwatch.schemas import DOUBLE, LONG, TEXT, TIME, optional
from spendwatch.session import cached
from spendwatch.sources.folders import write_concurrently
from spendwatch.sources.snapshots import SnapshotTable
from spendwatch.streaming.runtime import MicroBatch, StreamSettings, shift_timestamp

# Windows are indexed by their last pane. All rows of a snapshot have the same ``first_open``: the
# oldest window that the watermark has not closed.
_OPEN_PANES = StructType(
    optional(user_id=TEXT, pane=LONG, last_arrival=TIME, first_open=LONG)
    + optional(n=LONG, mean=DOUBLE, m2=DOUBLE, low=DOUBLE, high=DOUBLE)
)


class OpenPaneStore:
    """Stores a query's window state alongside its checkpoint."""

    def __init__(
        self, query_name: str, arrival_col: str, settings: StreamSettings
    ) -> None:
        self._checkpoint = settings.checkpoints / query_name
        self._arrival = arrival_col
        self._settings = settings
        self.snapshots = SnapshotTable(self._checkpoint / "open_panes", _OPEN_PANES)

    def in_use(self) -> bool:
        """Return whether the query uses this store. A query with state never switches backends."""
        if self.snapshots.folder.exists():
            return True
        return self._settings.long_batches and not (self._checkpoint / "state").exists()

    def advance(
        self,
        batch: MicroBatch,
        events: DataFrame,
        write_windows: Callable[[DataFrame], None],
        *,
        final: bool = False,
    ) -> None:
        """Merge a batch into the state and write the windows it updates (or closes, if ``final``).

        A retried batch starts from the same snapshot, so it produces the same windows.
        """
        windows = self._settings.windows
        pane = col("pane")
        last_arrival = F.max("last_arrival").alias("last_arrival")
        time_aggs = F.max(self._arrival).alias("last_arrival"), F.max(
            "event_time"
        ).alias("newest")
        previous_panes = self.snapshots.read(before=batch.number)
        with cached(pane_summaries(events, windows.slide, *time_aggs)) as new_panes:
            panes = new_panes.unionByName(previous_panes, allowMissingColumns=True)
            prev_first_open, first_open = self._first_open(panes)
            summaries = aggregate_windows(
                panes, windows, last_arrival, count("newest").alias("added")
            )
            should_emit = pane < lit(first_open) if final else col("added") > 0
            if prev_first_open is not None:
                should_emit &= pane >= prev_first_open
            window_stats = summaries.where(should_emit).select(
                *window_bounds(windows),
                "user_id",
                *moments.to_statistics(),
                "last_arrival",
            )
            open_panes = (
                panes.where(pane + windows.panes > lit(first_open))
                .groupBy(*PANE_KEY)
                .agg(
                    *moments.merge_summaries(),
                    last_arrival,
                    lit(first_open).alias("first_open"),
                )
            )
            write_concurrently(
                events.sparkSession,
                lambda: write_windows(window_stats),
                lambda: self.snapshots.write(open_panes, batch.number),
            )

    def _first_open(self, panes: DataFrame) -> tuple[int | None, int | None]:
        """Return the oldest open window before and after the batch (None until the first event)."""
        watermark = shift_timestamp(F.max("newest"), -self._settings.lateness)
        prev_first_open = F.max("first_open")
        watermark_pane = interval_index(watermark, self._settings.windows.slide)
        return tuple(
            panes.agg(
                prev_first_open, greatest(prev_first_open, watermark_pane)
            ).first()
        )
