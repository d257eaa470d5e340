"""Mergeable summary statistics for amounts.

A summary has five columns: the count ``n``, the ``mean``, the sum of squared deviations ``m2``,
the minimum ``low`` and the maximum ``high``. Summaries of disjoint sets merge into the summary of
their union, so events are aggregated once and downstream steps process far fewer rows.

Identical amounts always give an ``m2`` of exactly zero. Otherwise, floating-point error in a
zero-variance baseline would give the next amount an extremely large score.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

SUMMARY_COLUMNS = ["n", "mean", "m2", "low", "high"]

ColumnMap = Mapping[str, Column]


def alias_columns(columns: ColumnMap) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def _fields(summary: ColumnMap | Column | None, *names: str) -> list[Column]:
    return [col(name) if summary is None else summary[name] for name in names]


def summarize(value: Column | str) -> list[Column]:
    """Return aggregate expressions that summarize raw values, ignoring nulls."""
    n = F.count(value)
    low = F.min(value)
    high = F.max(value)
    is_constant = low == high
    return alias_columns(
        {
            "n": n,
            "mean": when(is_constant, low).otherwise(avg(value)),
            "m2": when(is_constant, 0.0).otherwise(var_pop(value) * n),
            "low": low,
            "high": high,
        }
    )


def merge_summaries() -> list[Column]:
    """Return aggregate expressions that merge the summaries in a group."""
    return alias_columns(
        {**finalize_merge(merge_terms()), "low": F.min("low"), "high": F.max("high")}
    )


def merge_terms(summary: Column | None = None) -> dict[str, Column]:
    """Return the intermediate aggregates for a merge, for use over a group or a window frame.

    Inputs are read from the ``summary`` struct if given, otherwise from top-level columns.
    """
    n, mean, m2 = _fields(summary, "n", "mean", "m2")
    total = n * mean
    return {
        "parts": F.count(mean),
        "n": F.sum(n),
        "total": F.sum(total),
        "within": F.sum(m2),
        "total_by_mean": covar_pop(total, mean),
        "n_by_mean": covar_pop(n, mean),
        "least_mean": F.min(mean),
        "greatest_mean": F.max(mean),
    }


def finalize_merge(terms: ColumnMap) -> dict[str, Column]:
    """Compute ``n``, ``mean`` and ``m2`` from evaluated `merge_terms`.

    The between-group sum of squares for k summaries is sum(n * (mean - M)^2), where M is the
    overall mean. Expanding the square would cause catastrophic cancellation for large, similar
    amounts, and using M directly would require a second pass. The equivalent form
    k * (cov(n * mean, mean) - M * cov(n, mean)) avoids both, because Spark's covariance is
    numerically stable, single-pass and supports map-side aggregation.
    """
    mean = try_divide(terms["total"], terms["n"])
    between = terms["parts"] * (terms["total_by_mean"] - mean * terms["n_by_mean"])
    means_equal = terms["greatest_mean"] - terms["least_mean"] == 0
    return {
        "n": terms["n"],
        "mean": when(means_equal, terms["least_mean"]).otherwise(mean),
        "m2": terms["within"]
        + when(means_equal, 0.0).otherwise(greatest(between, lit(0.0))),
    }


def combine_summaries(left: Column, right: Column) -> Column:
    """Merge two summary structs into a struct of ``n``, ``mean`` and ``m2``. Either may be null."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    right_weight = try_divide(right["n"], n)
    merged = {
        "n": n,
        "mean": when(delta == 0, left["mean"]).otherwise(
            try_divide(left["n"] * left["mean"] + right["n"] * right["mean"], n)
        ),
        "m2": left["m2"] + right["m2"] + delta * delta * left["n"] * right_weight,
    }
    return struct(
        *(coalesce(merged[key], left[key], right[key]).alias(key) for key in merged)
    )


def sample_stddev(summary: ColumnMap | Column | None = None) -> Column:
    """Return the sample standard deviation of a summary, or null for fewer than two values.

    Reads the top-level summary columns by default.
    """
    n, m2 = _fields(summary, "n", "m2")
    return when(n > 1, sqrt(m2 / (n - 1)))


def to_statistics(count: str = "n") -> list[Column]:
    """Convert summary columns to the four statistics stored in metrics tables."""
    return alias_columns(
        {
            "event_count": col(count),
            "mean_amount": col("mean"),
            "stddev_amount": sample_stddev(),
            "max_amount": col("high"),
        }
    )


def from_statistics() -> list[Column]:
    """Convert stored metrics to summary columns. A null standard deviation is treated as zero."""
    n = col("event_count")
    stddev = coalesce("stddev_amount", lit(0.0))
    return alias_columns(
        {
            "n": n,
            "mean": col("mean_amount"),
            "m2": stddev * stddev * greatest(n - 1, lit(0)),
            "low": lit(None).cast("double"),
            "high": col("max_amount"),
        }
    )
