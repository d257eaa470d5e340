"""Anomaly detection settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# A transaction is an outlier when it is more than THRESHOLD standard deviations from its baseline.
# Windows span WINDOW_LENGTH, start every WINDOW_SLIDE and accept data up to ALLOWED_LATENESS late.
THRESHOLD = 3.0
WINDOW_LENGTH = timedelta(minutes=5)
WINDOW_SLIDE = timedelta(seconds=10)
ALLOWED_LATENESS = timedelta(minutes=1)
TRIGGER_INTERVAL = timedelta(seconds=10)
RETENTION = timedelta(days=7)

# Global amount threshold, used as a benchmark for per-user scoring.
AMOUNT_LIMIT = 500.0


@dataclass(frozen=True)
class SlidingWindowSpec:
    """Half-open, epoch-aligned event-time windows of ``length`` that start every ``slide``.

    A *pane* is one slide interval. Every window consists of consecutive panes, so statistics are
    computed once per pane and then merged.
    """

    length: timedelta = WINDOW_LENGTH
    slide: timedelta = WINDOW_SLIDE

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                f"window length {self.length} must be a positive multiple of the slide {self.slide}"
            )

    @classmethod
    def tumbling(cls, length: timedelta = WINDOW_LENGTH):
        """Create a spec for non-overlapping windows."""
        return cls(length, length)

    @property
    def panes(self) -> int:
        """The number of panes per window, which equals the number of windows per event."""
        return self.length // self.slide


@dataclass(frozen=True)
class ParameterBounds:
    """The default value and allowed range of an integer request parameter."""

    name: str
    default: int
    least: int
    most: int

    def resolve(self, value: int | None) -> int:
        """Return ``value``, or the default if ``None``. Raise ``ValueError`` if out of range."""
        if value is None:
            return self.default
        if not self.least <= value <= self.most:
            raise ValueError(
                f"{self.name} must be {self.least} to {self.most}, not {value}"
            )
        return value


# Bounds for read request parameters. Lookbacks are in minutes, limits in rows.
PAGE_LOOKBACK = ParameterBounds("lookback", default=15, least=1, most=1440)
SUMMARY_LOOKBACK = ParameterBounds("lookback", default=60, least=1, most=1440)
DASHBOARD_LOOKBACK = ParameterBounds("lookback", default=15, least=5, most=120)
METRICS_LIMIT = ParameterBounds("limit", default=500, least=1, most=5000)
ANOMALIES_LIMIT = ParameterBounds("limit", default=200, least=1, most=2000)
