"""Baseline policies that select which of a user's amounts an event is scored against.

All events in a pane share a baseline, so policies only need pane summaries. A baseline is a struct
of ``n``, ``mean`` and ``stddev``, or null when there is no data to compare against.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, struct, when

from spendwatch.functions import moments
from spendwatch.functions.clock import floor_div
from spendwatch.operators.panes import (
    BLOCK_KEY,
    BLOCK_PANES,
    block_size,
    assign_overlapping_blocks,
)
from spendwatch.settings import WINDOW_SLIDE, SlidingWindowSpec


@dataclass(frozen=True)
class LatestWindow:
    """The user's latest non-empty pane before the event's pane.

    This matches a streaming job that picks the stored window with the latest end time: that window
    has just opened, so it contains a single pane. If ``max_age`` is set, there is no baseline when
    the two panes start more than ``max_age`` apart.
    """

    slide: timedelta = WINDOW_SLIDE
    max_age: timedelta | None = None


@dataclass(frozen=True)
class ClosedWindow(SlidingWindowSpec):
    """The latest complete window ending at or before the event. Recommended for detection."""


@dataclass(frozen=True)
class CurrentPane:
    """The event's pane, including the event. Matches a streaming job that writes metrics first."""

    slide: timedelta = WINDOW_SLIDE


BaselinePolicy = LatestWindow | ClosedWindow | CurrentPane


def common_slide(policies: Mapping[str, BaselinePolicy]) -> timedelta:
    """Return the pane length from which all policies can be computed."""
    slide = min(policy.slide for policy in policies.values())
    for name, policy in policies.items():
        can_merge_panes = isinstance(policy, ClosedWindow) and not policy.slide % slide
        if policy.slide != slide and not can_merge_panes:
            raise ValueError(f"policy {name} cannot be computed from panes of {slide}")
    return slide


def with_baselines(
    panes: DataFrame,
    policies: Mapping[str, BaselinePolicy],
    tallies: Sequence[str] = (),
) -> DataFrame:
    """Add one baseline column per named policy to pane summaries.

    ``tallies`` lists count columns in ``panes``. Each is summed over the panes a baseline covers
    and added to that baseline as an extra field.
    """
    slide = common_slide(policies)
    closed_policies = {}
    for name, policy in policies.items():
        if isinstance(policy, ClosedWindow):
            closed_policies[name] = policy
        elif isinstance(policy, LatestWindow):
            panes = _with_previous_pane(panes, name, policy, tallies)
        else:
            panes = panes.withColumn(name, _current_pane_baseline(tallies))
    return (
        _with_closed_windows(panes, closed_policies, slide, tallies)
        if closed_policies
        else panes
    )


def _baseline_struct(summary: moments.ColumnMap, tallies: moments.ColumnMap) -> Column:
    fields = {
        "n": summary["n"],
        "mean": summary["mean"],
        "stddev": moments.sample_stddev(summary),
    }
    return struct(*moments.alias_columns({**fields, **tallies}))


def _current_pane_baseline(tallies: Sequence[str]) -> Column:
    summary = {name: col(name) for name in moments.SUMMARY_COLUMNS}
    return _baseline_struct(summary, {name: col(name) for name in tallies})


def _with_previous_pane(
    panes: DataFrame, name: str, policy: LatestWindow, tallies: Sequence[str]
) -> DataFrame:
    """Add the previous non-empty pane as a baseline without sorting a user's history in one task.

    Most panes have their predecessor in the same block. The rest are resolved by a second window
    over only the first and last pane of each of the user's blocks, which handles gaps of any size.
    """
    previous = col("_previous")
    current = struct("pane", _current_pane_baseline(tallies).alias("baseline"))
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("pane")
    with_block = panes.withColumns(
        {"_own": current, "block": floor_div(col("pane"), BLOCK_PANES)}
    )
    with_neighbours = with_block.withColumns(
        {
            "_previous": lag("_own").over(block_window),
            "_next": lead("pane").over(block_window),
        }
    )
    # Apply the second window to all panes so the first is evaluated only once. Interior panes stay
    # partitioned by block.
    interior_block = when(previous.isNotNull() & col("_next").isNotNull(), col("block"))
    cross_block_lag = lag(current).over(
        Window.partitionBy("user_id", interior_block).orderBy("pane")
    )
    with_previous = with_neighbours.withColumn(
        "_previous", coalesce(previous, cross_block_lag)
    )
    baseline = previous["baseline"]
    if policy.max_age is not None:
        is_recent = col("pane") - previous["pane"] <= policy.max_age // policy.slide
        baseline = when(is_recent, baseline)
    return with_previous.select(*panes.columns, baseline.alias(name))


def _with_closed_windows(
    panes: DataFrame,
    policies: Mapping[str, ClosedWindow],
    slide: timedelta,
    tallies: Sequence[str],
) -> DataFrame:
    """Merge the panes of each policy's window using range frames that share a single shuffle."""
    lookback = max(
        (policy.length + policy.slide) // slide - 1 for policy in policies.values()
    )
    terms = {**moments.merge_terms(), **{name: F.sum(name) for name in tallies}}
    window_columns, baselines = {}, {}
    for name, policy in policies.items():
        step = policy.slide // slide
        position = col("pane") if step == 1 else floor_div(col("pane"), step)
        frame = (
            Window.partitionBy(*BLOCK_KEY)
            .orderBy(position)
            .rangeBetween(-policy.panes, -1)
        )
        window_columns |= {
            f"_{name}_{term}": column.over(frame) for term, column in terms.items()
        }
        values = {term: col(f"_{name}_{term}") for term in terms}
        baseline = _baseline_struct(
            moments.finalize_merge(values), {tally: values[tally] for tally in tallies}
        )
        baselines[name] = when(values["n"] > 0, baseline)
    return (
        assign_overlapping_blocks(panes, lookback, block_size(lookback))
        .withColumns(window_columns)
        .where(~col("borrowed"))
        .select(*panes.columns, *moments.alias_columns(baselines))
    )
