"""A supervised benchmark for the Z-score rule: logistic regression on user history features.

Features are derived only from the event and the user's earlier events, never from labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    rint,
    try_divide,
    when,
    xxhash64,
)

from spendwatch.functions.clock import floor_div
from spendwatch.functions.moments import alias_columns
from spendwatch.operators.evaluation import LABEL
from spendwatch.operators.ordered import OrderedScan
from spendwatch.operators.panes import BLOCK_PANES, PANE_KEY, with_pane
from spendwatch.settings import WINDOW_SLIDE
from spendwatch.sources.folders import materialize

# Each feature's minimum, maximum and the bin width used for training.
#   size:        the log of the amount
#   lift:        how far size exceeds the mean log of the user's earlier amounts
#   strangeness: the fraction of the user's earlier events at other locations
#   novelty:     1 for a user's first events, decaying towards 0 as their history grows
#   blind_size:  size times novelty, since the raw amount matters most when there is no history
FEATURES = {
    "size": (0.0, 12.0, 0.5),
    "lift": (0.0, 4.0, 0.125),
    "strangeness": (0.0, 1.0, 0.25),
    "novelty": (0.0, 1.0, 0.25),
    "blind_size": (0.0, 12.0, 1.0),
}

# Log amounts are summed as integer thousandths so the sums do not depend on row order.
_LOG_UNITS = 1000


def with_features(events: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns, using only earlier panes as each event's history."""
    log_amount = log1p(greatest("amount", lit(0.0)))
    join_keys = [*PANE_KEY, "place"]
    keyed_events = with_pane(events, WINDOW_SLIDE).withColumn(
        "place", xxhash64("location")
    )
    location_totals = materialize(
        keyed_events.groupBy(*join_keys).agg(
            count("*").alias("visits"),
            F.sum((log_amount * _LOG_UNITS).cast("long")).alias("units"),
        )
    )

    def build_exclusive_scan(*keys: str) -> OrderedScan:
        return OrderedScan(
            keys, col("pane"), floor_div(col("pane"), BLOCK_PANES), strict=True
        )

    history = build_exclusive_scan("user_id").sums(
        location_totals, {"seen": col("visits"), "spent": col("units")}
    )
    history = build_exclusive_scan("user_id", "place").sums(
        history, {"seen_here": col("visits")}
    )

    prior_count = col("seen")
    other_location_ratio = when(
        col("location").isNotNull(),
        (prior_count - col("seen_here")) / (prior_count + 1),
    )
    raw_features = {
        "size": log_amount,
        "lift": log_amount - try_divide("spent", prior_count) / _LOG_UNITS,
        "strangeness": other_location_ratio,
        "novelty": 1 / (prior_count + 1),
        "blind_size": log_amount / (prior_count + 1),
    }
    clamped = {
        name: least(greatest(raw_features[name], lit(min_value)), lit(max_value))
        for name, (min_value, max_value, _) in FEATURES.items()
    }
    return keyed_events.join(history, join_keys).select(
        *events.columns, *alias_columns(clamped)
    )


def train(features_df: DataFrame) -> PipelineModel:
    """Fit the model to the labelled rows.

    A single pass bins the rows on the fixed grid defined by `FEATURES`. The solver then iterates
    over the weighted bins (fewer than a million) in a fixed order, so its cost is independent of
    the input size and the model is deterministic.
    """
    binned_features = {
        name: rint(col(name) / width) * width
        for name, (_, _, width) in FEATURES.items()
    }
    labelled = features_df.where(col(LABEL).isNotNull()).select(
        *alias_columns(binned_features), col(LABEL).cast("double").alias("label")
    )
    # Add one all-zero example per class so the fit is defined even when a class has no rows.
    placeholders = features_df.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in FEATURES),
        col("id").cast("double").alias("label"),
    )
    weighted_bins = (
        labelled.unionByName(placeholders)
        .groupBy(*labelled.columns)
        .agg(count("*").alias("weight"))
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        materialize(
            weighted_bins.repartition(1).sortWithinPartitions(*labelled.columns)
        )
    )


def with_probability(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace the feature columns with the model's ``outlier_probability``."""
    passthrough_columns = [name for name in features_df.columns if name not in FEATURES]
    probability = vector_to_array(col("probability"))[1].alias("outlier_probability")
    return model.transform(features_df).select(*passthrough_columns, probability)
