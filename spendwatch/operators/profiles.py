"""Fit per-user spending profiles. Amounts are modelled as log-normal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, log, sqrt, struct, when

from spendwatch.functions import moments
from spendwatch.functions.bins import log_bin
from spendwatch.functions.scores import exceeds_with_margin, z_score
from spendwatch.operators.ordered import OrderedScan
from spendwatch.operators.skew import join_by_user
from spendwatch.settings import THRESHOLD


def _log_summaries(events: DataFrame) -> DataFrame:
    log_amounts = events.where(col("amount") > 0).select(
        "user_id", log("amount").alias("log_amount")
    )
    return log_amounts.groupBy("user_id").agg(*moments.summarize("log_amount"))


def _lognormal_fit_columns() -> list[Column]:
    return [
        col("n").alias("event_count"),
        col("mean").alias("fitted_mu"),
        sqrt(col("m2") / col("n")).alias("fitted_sigma"),
    ]


def fit_profiles(events: DataFrame) -> DataFrame:
    """Fit a log-normal distribution to each user's positive amounts by maximum likelihood."""
    return _log_summaries(events).select("user_id", *_lognormal_fit_columns())


def add_profile_drift(fits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``mu_shift``: ``fitted_mu`` minus the stored profile's ``mu``; null without a profile."""
    return fits.join(profiles.select("user_id", "mu"), "user_id", "left").select(
        *fits.columns, (col("fitted_mu") - col("mu")).alias("mu_shift")
    )


def fit_scoring_model(events: DataFrame) -> DataFrame:
    """Return per-user fits and a global fit (null ``user_id``), excluding zero-variance fits."""
    user_summaries = _log_summaries(events)
    summaries = user_summaries.unionByName(
        user_summaries.agg(*moments.merge_summaries()), allowMissingColumns=True
    )
    return summaries.where(col("m2") > 0).select("user_id", *_lognormal_fit_columns())


def flag_against_model(
    events: DataFrame, model: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return log-amount outliers under each user's fit, falling back to the global fit."""
    fit = struct("fitted_mu", "fitted_sigma").alias("fit")
    user_fit = col("fit")
    global_fit = model.where(col("user_id").isNull()).select(fit).scalar()
    score = z_score(log("amount"), col("fitted_mu"), col("fitted_sigma"))
    return (
        join_by_user(
            events.where(col("amount") > 0), model.select("user_id", fit), "left"
        )
        .withColumn("model_scope", when(user_fit.isNull(), "global").otherwise("user"))
        .withColumn("fit", coalesce(user_fit, global_fit))
        .select(*events.columns, "model_scope", "fit.*")
        .withColumn("z_score", score)
        .where(exceeds_with_margin(col("z_score"), threshold))
    )


def compute_median_amounts(events: DataFrame) -> DataFrame:
    """Compute each user's exact ``median_amount``.

    Amounts are ranked in blocks, because the built-in exact median keeps all of a user's amounts
    in memory.
    """
    amount_counts = events.groupBy("user_id", "amount").agg(count("*").alias("copies"))
    scan = OrderedScan(["user_id"], col("amount"), log_bin(col("amount"), 16))
    cumulative_count = col("rank")
    total_count = col("rank_total")
    return (
        scan.sums(amount_counts, {"rank": col("copies")})
        .where(
            (2 * cumulative_count >= total_count)
            & (2 * (cumulative_count - col("copies")) <= total_count)
        )
        .groupBy("user_id")
        .agg(avg("amount").alias("median_amount"))
    )
