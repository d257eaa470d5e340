"""Compute baselines over the exact trailing window before each event.

A range frame over raw events would be quadratic in a high-volume user's event rate, and would
buffer all of their recent events in one task. Instead, the window is split into three segments: the
complete panes in the *middle*, the *head* of the event's own pane, and the *tail* of the pane one
window length earlier. Most panes can be pruned as outlier-free from the middle alone. For the rest,
heads and tails are running aggregates within narrow time buckets (*strips*) of the pane, so the
work is linear and no group exceeds the distinct timestamps of two strips, regardless of skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from spendwatch.functions import moments
from spendwatch.functions.clock import to_microseconds
from spendwatch.operators.baselines import ClosedWindow, with_baselines
from spendwatch.operators.panes import PANE_KEY, pane_summaries, with_pane
from spendwatch.operators.scoring import find_baselines_with_outliers, filter_outliers
from spendwatch.settings import THRESHOLD, SlidingWindowSpec
from spendwatch.sources.folders import materialize

_INSTANT_KEY = ["user_id", "event_time"]

# Strip width, which also caps the number of distinct timestamps per strip.
_STRIP_MICROS = 100_000


def flag_trailing_outliers(
    events: DataFrame,
    windows: SlidingWindowSpec = SlidingWindowSpec(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return outliers against the user's amounts in ``[event_time - windows.length, event_time)``.

    Adds ``z_score``, ``window_mean``, ``window_stddev`` and ``baseline_count``. The slide only
    controls how finely the work is partitioned; it does not change the result.
    """
    if windows.panes < 2:
        raise ValueError("the slide must be shorter than the window")
    candidate_panes = materialize(_find_candidate_panes(events, windows, threshold))
    baselines = _with_trailing_baseline(
        materialize(_pieces(events, candidate_panes, windows))
    )
    baselines_with_count = baselines.withColumn("baseline_count", col("baseline.n"))
    outlier_baselines = find_baselines_with_outliers(
        baselines_with_count, [*_INSTANT_KEY, "baseline_count"], threshold
    )
    return filter_outliers(events, outlier_baselines, _INSTANT_KEY, threshold)


def _find_candidate_panes(
    events: DataFrame, windows: SlidingWindowSpec, threshold: float
) -> DataFrame:
    """Return the panes that may contain an outlier, each with its ``middle`` segment's summary."""
    policies = {
        "middle": ClosedWindow(windows.length - windows.slide, windows.slide),
        "with_tail": ClosedWindow(windows.length, windows.slide),
    }
    n, n_with_tail = (coalesce(col(name)["n"], lit(0)) for name in policies)
    mean = col("middle.mean")
    m2 = coalesce(col("middle.stddev") ** 2 * (n - 1), lit(0.0))
    panes = with_baselines(pane_summaries(events, windows.slide), policies).select(
        *PANE_KEY,
        when(
            n > 0, struct(*moments.alias_columns({"n": n, "mean": mean, "m2": m2}))
        ).alias("middle"),
        (n_with_tail > n).alias("has_tail"),
        (n_with_tail + col("n") - 1).alias("most"),
        greatest(col("high") - mean, mean - col("low")).alias("distance"),
    )
    can_prune = (col("most") < 2) | (_score_bound() < threshold)
    return panes.where(~can_prune.eqNullSafe(True)).drop("most", "distance")


def _score_bound() -> Column:
    """Return an upper bound on the absolute z-score within ``distance`` of the middle's mean.

    The bound is null if the middle segment has zero variance.

    Suppose k amounts are added to the middle's n. To shift the mean by d, they must add at least
    d^2 * n * (n + k) / k to m2. For any d, the Cauchy-Schwarz inequality then gives
    z^2 <= (n + k - 1) * distance^2 / m2 + k / n, which is greatest when n + k equals ``most``.
    """
    max_count = col("most")
    n = col("middle.n")
    m2 = col("middle.m2")
    return sqrt(
        try_divide((max_count - 1) * col("distance") ** 2, m2) + (max_count - n) / n
    )


def _pieces(
    events: DataFrame, candidate_panes: DataFrame, windows: SlidingWindowSpec
) -> DataFrame:
    """Return the partial aggregates for each pane's baselines, by ``offset`` within the pane.

    A timestamp's summary is a ``head`` in its own pane and a ``tail`` one window later. The middle
    panes are represented by a single head that sorts before all timestamps.
    """
    pane, shift = col("pane"), col("shift")
    shifts = when(col("has_tail"), lit([0, windows.panes])).otherwise(lit([0]))
    source_panes = candidate_panes.withColumn("shift", explode(shifts)).select(
        "user_id", (pane - shift).alias("pane"), shift
    )
    summary = struct("n", "mean", "m2")
    is_head = shift == 0
    timestamp_summaries = (
        with_pane(events.select(*_INSTANT_KEY, "amount"), windows.slide)
        .join(source_panes, PANE_KEY)
        .groupBy(*_INSTANT_KEY, (pane + shift).alias("pane"), shift)
        .agg(*moments.summarize("amount"))
        .select(
            *PANE_KEY,
            pmod(unix_micros("event_time"), lit(to_microseconds(windows.slide))).alias(
                "offset"
            ),
            when(is_head, summary).alias("head"),
            when(~is_head, summary).alias("tail"),
            when(is_head, col("event_time")).alias("event_time"),
            "low",
            "high",
        )
    )
    middle_summaries = candidate_panes.select(
        *PANE_KEY, lit(-1).cast("long").alias("offset"), col("middle").alias("head")
    )
    return timestamp_summaries.unionByName(middle_summaries, allowMissingColumns=True)


def _with_trailing_baseline(partial_aggs: DataFrame) -> DataFrame:
    """Add each timestamp's ``baseline``, merging heads before its offset and tails at or after it.

    Each strip of a pane is scanned independently. The other strips' contribution is carried in as
    one extra row with a null offset, which sorts first in both scan directions.
    """
    strips = partial_aggs.withColumn("strip", floor(col("offset") / _STRIP_MICROS))
    strip_totals = strips.groupBy(*PANE_KEY, "strip").agg(
        *(
            _build_summary_struct(moments.merge_terms(col(segment))).alias(segment)
            for segment in ("head", "tail")
        )
    )
    carry_in = _merge_cumulative_summaries(
        strip_totals, PANE_KEY, "strip", own_tail=False
    )
    strips_with_carry = strips.unionByName(carry_in, allowMissingColumns=True)
    summary = col("summary")
    fields = {
        "n": summary["n"],
        "mean": summary["mean"],
        "stddev": moments.sample_stddev(summary),
    }
    return (
        _merge_cumulative_summaries(
            strips_with_carry, [*PANE_KEY, "strip"], "offset", own_tail=True
        )
        .where(col("event_time").isNotNull())
        .withColumn("summary", moments.combine_summaries(col("head"), col("tail")))
        .withColumn("baseline", struct(*moments.alias_columns(fields)))
    )


def _merge_cumulative_summaries(
    df: DataFrame, partition_cols: list[str], order_col: str, own_tail: bool
) -> DataFrame:
    """Within each partition, merge preceding heads into ``head`` and following tails into ``tail``.

    The current row's head is excluded; its tail is included only if ``own_tail`` is set.
    """
    window_spec = Window.partitionBy(*partition_cols)
    frame_start = Window.unboundedPreceding
    tail_frame_end = Window.currentRow if own_tail else -1
    frames = {
        "head": window_spec.orderBy(asc_nulls_first(order_col)).rangeBetween(
            frame_start, -1
        ),
        "tail": window_spec.orderBy(desc_nulls_first(order_col)).rangeBetween(
            frame_start, tail_frame_end
        ),
    }
    for segment, frame in frames.items():
        terms = moments.merge_terms(col(segment))
        df = (
            df.withColumns(
                {f"_{term}": column.over(frame) for term, column in terms.items()}
            )
            .withColumn(
                segment,
                _build_summary_struct({term: col(f"_{term}") for term in terms}),
            )
            .select(*df.columns)
        )
    return df


def _build_summary_struct(terms: moments.ColumnMap) -> Column:
    """Build a summary struct from aggregated `moments.merge_terms`; null if they cover no amounts."""
    merged = moments.finalize_merge(terms)
    return when(merged["n"] > 0, struct(*moments.alias_columns(merged)))
