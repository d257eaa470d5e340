"""Z-score and outlier threshold expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, nanvl, when

# A baseline merged from partial aggregates can be off by a few ULPs, depending on merge order.
# Thresholds for such baselines are scaled by this factor, so that a score exactly at the threshold
# is never flagged, regardless of partitioning.
MERGE_MARGIN = 1 + 1e-12


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return (value > -math.inf) & (value < math.inf)


def z_score(amount: Column, mean: Column, stddev: Column) -> Column:
    """Return the signed distance from the mean, in standard deviations.

    A zero-variance baseline cannot distinguish outliers from normal amounts, so the score is 0.
    If the mean is null, there is no baseline and the score is null.
    """
    return when(stddev > 0, (amount - mean) / stddev).when(mean.isNotNull(), 0.0)


def exceeds(score: Column, threshold: float) -> Column:
    """Check whether the absolute score is strictly above the threshold. False for null and NaN."""
    return coalesce((F.abs(score) > threshold) & ~isnan(score), lit(False))


def exceeds_with_margin(score: Column, threshold: float) -> Column:
    """Apply `exceeds` with a rounding tolerance, for computed rather than stored baselines."""
    return exceeds(score, threshold * MERGE_MARGIN)


def abs_score(score: Column) -> Column:
    """Return the absolute score, or 0 if the score is null or NaN."""
    return nanvl(coalesce(F.abs(score), lit(0.0)), lit(0.0))
