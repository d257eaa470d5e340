"""Fault injection to verify on real storage that a stream recovers without duplicating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendwatch.sources.tables import Sink


class SimulatedCrash(RuntimeError):
    """The failure injected by `CrashingSink`."""


class CrashingSink:
    """Wraps a sink and fails once, right after its ``nth`` write.

    This is the worst case for recovery: the batch is written but not committed to the checkpoint.
    """

    def __init__(self, sink: Sink, nth: int) -> None:
        self._sink = sink
        self._writes_left = nth

    def append(self, df: DataFrame, batch_label: str) -> None:
        self._sink.append(df, batch_label)
        self._writes_left -= 1
        if self._writes_left == 0:
            raise SimulatedCrash(
                f"failing on purpose after writing batch {batch_label}"
            )

    def __getattr__(self, name: str):
        return getattr(self._sink, name)
