"""Generate reproducible transactions with labelled outliers for evaluating the detector."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    format_string,
    lit,
    monotonically_increasing_id,
    rint,
    struct,
    timestamp_micros,
    unix_micros,
)

from spendwatch.functions.clock import to_utc, interval_index, to_microseconds
from spendwatch.functions.draws import KeyedRandom
from spendwatch.operators.ordered import with_index
from spendwatch.operators.profiles import compute_median_amounts
from spendwatch.operators.skew import join_by_user
from spendwatch.sources.folders import materialize

# Generator settings: home locations, ranges of a profile's log-normal parameters, the event rate
# (500 transactions per second), and the frequency and amount multiplier of injected outliers.
LOCATIONS = ("NYC", "SF", "LON", "SGP", "BLR", "SYD", "TOR", "BER")
MU_RANGE = (2.3, 4.0)
SIGMA_RANGE = (0.3, 0.6)
TRANSACTION_SPACING = timedelta(milliseconds=2)
OUTLIER_SPACING = timedelta(seconds=30)
OUTLIER_FACTORS = (40.0, 120.0)


def _round_to_cents(amount: Column) -> Column:
    return rint(amount * 100) / 100


def generate_profiles(
    accounts: DataFrame, account_number_col: str, seed: int
) -> DataFrame:
    """Generate a spending profile per account, determined only by its number and the seed."""
    rng = KeyedRandom(seed, account_number_col)
    return accounts.select(
        account_number_col,
        format_string("user_%04d", account_number_col).alias("user_id"),
        rng.uniform("mu", *MU_RANGE).alias("mu"),
        rng.uniform("sigma", *SIGMA_RANGE).alias("sigma"),
        concat(lit("dev_"), rng.hex_digits("device", 8)).alias("device_id"),
        rng.choice("home", LOCATIONS).alias("home_location"),
    )


def generate_transactions(
    profiles: DataFrame,
    events_per_profile: int,
    start: datetime,
    seed: int,
    spacing: timedelta = TRANSACTION_SPACING,
) -> DataFrame:
    """Generate evenly spaced, non-anomalous transactions for uniformly sampled users.

    Each user gets ``events_per_profile`` transactions on average.
    """
    user_count = profiles.count()
    rng = KeyedRandom(seed, "row_index")
    row_indices = profiles.sparkSession.range(user_count * events_per_profile).toDF(
        "row_index"
    )
    event_micros = unix_micros(lit(to_utc(start))) + col("row_index") * to_microseconds(
        spacing
    )
    return (
        row_indices.withColumn("index", rng.index("user", max(user_count, 1)))
        .join(with_index(profiles, "user_id"), "index")
        .select(
            "row_index",
            "user_id",
            timestamp_micros(event_micros).alias("event_time"),
            _round_to_cents(exp(col("mu") + col("sigma") * rng.normal("amount"))).alias(
                "amount"
            ),
            col("home_location").alias("location"),
            "device_id",
            lit(False).alias("injected_anomaly"),
        )
    )


def plant_outliers(
    events: DataFrame,
    profiles: DataFrame,
    seed: int,
    spacing: timedelta = OUTLIER_SPACING,
) -> DataFrame:
    """Turn the first event of every interval except the earliest into a labelled outlier.

    Each outlier gets a large multiple of the user's median amount and a location sampled from the
    profiles' home locations. Every row keeps its input amount as ``original_amount``.
    """
    events = events.select("user_id", "event_time", "amount", "location", "device_id")
    interval = interval_index("event_time", spacing).alias("interval")
    first_event_times = materialize(
        events.groupBy(interval).agg(F.min("event_time").alias("event_time"))
    )

    # Only events at an interval's earliest timestamp are candidates, so only those are materialized.
    # Row ids distinguish exact duplicates, and materializing keeps the ids stable across reads.
    earliest_events = events.join(first_event_times, "event_time", "left_semi")
    candidates = materialize(
        earliest_events.withColumn("row_id", monotonically_increasing_id())
    )
    first_event = F.min(struct("user_id", "amount", "device_id", "location", "row_id"))
    first_per_interval = materialize(
        candidates.groupBy(interval).agg(
            first_event["user_id"].alias("user_id"),
            first_event["row_id"].alias("row_id"),
        )
    )
    targets = first_per_interval.where(
        col("interval") > first_per_interval.agg(F.min("interval")).scalar()
    )

    home_locations = profiles.select("home_location").distinct()
    rng = KeyedRandom(seed, "interval")
    outlier_amount = _round_to_cents(
        _round_to_cents(col("usual")) * rng.uniform("factor", *OUTLIER_FACTORS)
    )
    outliers = materialize(
        _with_median_amount(targets, events, profiles)
        .withColumn("index", rng.index("location", max(home_locations.count(), 1)))
        .join(with_index(home_locations, "home_location"), "index", "left")
        .select("row_id", outlier_amount.alias("new_amount"), "home_location")
    )
    candidates_with_outliers = candidates.join(outliers, "row_id", "left")
    remaining_events = events.join(first_event_times, "event_time", "left_anti")
    return candidates_with_outliers.unionByName(
        remaining_events, allowMissingColumns=True
    ).select(
        "user_id",
        "event_time",
        col("amount").alias("original_amount"),
        coalesce("new_amount", "amount").alias("amount"),
        coalesce("home_location", "location").alias("location"),
        "device_id",
        col("new_amount").isNotNull().alias("injected_anomaly"),
    )


def generate_labelled_traffic(
    profiles: DataFrame,
    events_per_profile: int,
    start: datetime,
    seed: int,
    spacing: timedelta = TRANSACTION_SPACING,
    outlier_spacing: timedelta = OUTLIER_SPACING,
) -> DataFrame:
    """Generate an archive of normal transactions and injected outliers, with no ingestion delay."""
    normal_events = generate_transactions(
        profiles, events_per_profile, start, seed, spacing
    )
    labelled_events = plant_outliers(normal_events, profiles, seed, outlier_spacing)
    return labelled_events.drop("original_amount").withColumn(
        "received_at", col("event_time")
    )


def _with_median_amount(
    targets: DataFrame, events: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add ``usual``: the user's profile median, falling back to the median of their events."""
    users_without_profile = (
        targets.join(profiles, "user_id", "left_anti").select("user_id").distinct()
    )
    observed_medians = compute_median_amounts(
        join_by_user(events, users_without_profile, "left_semi")
    )
    return (
        targets.join(profiles.select("user_id", "mu"), "user_id", "left")
        .join(observed_medians, "user_id", "left")
        .withColumn("usual", coalesce(exp("mu"), "median_amount"))
    )
