"""Salted joins on ``user_id`` that avoid skew when one user has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from spendwatch.session import get_shuffle_partitions

# A heavy user has at least 1/HEAVY_SHARE_DENOMINATOR of the rows, so this also caps their number.
HEAVY_SHARE_DENOMINATOR = 100

# With this many counters, the sketch's count error is below 0.1% of the total row count.
_SKETCH_COUNTERS = 4096


def approx_top_users() -> Column:
    """Return an aggregate of the most frequent users, as structs of ``item`` and estimated ``count``.

    Uses a fixed-size frequent-items sketch, so no per-user data is shuffled.
    """
    return expr(f"approx_top_k(user_id, {HEAVY_SHARE_DENOMINATOR}, {_SKETCH_COUNTERS})")


def find_heavy_users(df: DataFrame) -> list:
    """Return the IDs of the heavy hitters: users with a large share of the rows in ``df``."""
    total_rows, top_users = df.agg(F.count("*"), approx_top_users()).first()
    return [
        user
        for user, count in top_users
        if count * HEAVY_SHARE_DENOMINATOR >= total_rows and user is not None
    ]


def join_by_user(
    df: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    heavy_users: Sequence | None = None,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` with few rows per user, using a salted inner or left join.

    Heavy users' rows are distributed across salts, and their ``lookup`` rows are replicated to each
    salt. Other users are joined as usual. If omitted, ``heavy_users`` is computed from ``df``. It
    affects only partition balance, never the result, so it may come from a sample.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    is_heavy = col("user_id").isin(
        list(find_heavy_users(df) if heavy_users is None else heavy_users)
    )
    num_salts = when(is_heavy, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, ["user_id", "_salt"], how).drop("_salt")
