"""Sigma clipping: drop a user's outliers, recompute their statistics, and repeat to convergence.

Iterating over the events would scan them dozens of times. Instead, clipping runs on a per-user
histogram whose size depends on the range of the amounts rather than their count. The result is
exact unless a cutoff falls inside a bin with multiple distinct amounts. The few affected users are
reprocessed with a new histogram that has the highest resolution around their cutoffs.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, struct, transform, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from spendwatch.functions import moments
from spendwatch.functions.bins import log_bin
from spendwatch.functions.scores import MERGE_MARGIN
from spendwatch.operators.kernels import clip_users
from spendwatch.operators.skew import find_heavy_users, join_by_user
from spendwatch.schemas import DOUBLE, INT, LONG, optional
from spendwatch.settings import THRESHOLD
from spendwatch.sources.folders import materialize

# Bins per factor of e. The initial histogram has under 80,000 bins from a cent to a million.
_FIRST_RESOLUTION = 4096
_REFINED_RESOLUTION = 256

# ``cuts`` is null once the user's statistics are exact.
_CLIPPED_FIELDS = optional(
    rounds=INT,
    kept_count=LONG,
    removed_count=LONG,
    mean_amount=DOUBLE,
    stddev_amount=DOUBLE,
    cuts=ArrayType(DOUBLE),
)


def clipped_baselines(events: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each user's clipping rounds, kept and removed counts, and clipped mean and stddev."""
    histogram = events.groupBy(
        "user_id", log_bin(col("amount"), _FIRST_RESOLUTION)
    ).agg(*moments.summarize("amount"))
    exact_results, amounts, heavy_users = [], None, []
    while True:
        clipped = materialize(_clip(histogram, threshold))
        exact_results.append(clipped.where(col("cuts").isNull()).drop("cuts"))
        unresolved_users = clipped.where(col("cuts").isNotNull()).select(
            "user_id", "cuts"
        )
        if unresolved_users.isEmpty():
            return reduce(DataFrame.unionByName, exact_results)
        if amounts is None:
            heavy_users = find_heavy_users(events)
            unresolved_events = join_by_user(
                events, unresolved_users, "left_semi", heavy_users
            )
            amounts = materialize(
                unresolved_events.groupBy("user_id", "amount").agg(
                    *moments.summarize("amount")
                )
            )
        histogram = _bin_by_nearest_cutoff(
            join_by_user(amounts, unresolved_users, "inner", heavy_users)
        )


def _bin_by_nearest_cutoff(amounts: DataFrame) -> DataFrame:
    """Bin distinct amounts by their nearest cutoff and their signed distance from it."""
    amount = col("amount")
    distances = transform(
        "cuts", lambda cutoff: struct(F.abs(amount - cutoff), cutoff.alias("cut"))
    )
    return (
        amounts.withColumn("cut", array_min(distances)["cut"])
        .groupBy("user_id", "cut", log_bin(amount - col("cut"), _REFINED_RESOLUTION))
        .agg(*moments.merge_summaries())
    )


def _clip(histogram: DataFrame, threshold: float) -> DataFrame:
    schema = StructType([histogram.schema["user_id"], *_CLIPPED_FIELDS])
    clip_partition = partial(
        clip_users, schema=to_arrow_schema(schema), threshold=threshold * MERGE_MARGIN
    )
    return (
        histogram.select("user_id", *moments.SUMMARY_COLUMNS)
        .repartition("user_id")
        .sortWithinPartitions(xxhash64("user_id"), "user_id", "low")
        .mapInArrow(clip_partition, schema)
    )
