"""Evaluate detectors against the ``injected_anomaly`` label.

Unscored events count as unflagged. Unlabelled events contribute to baselines but are excluded from
the confusion matrix. All candidates are evaluated in one pass as columns of a single aggregation,
and only the final counts are unpivoted into rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    inline,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from spendwatch.functions.bins import log_bin
from spendwatch.functions.clock import to_utc
from spendwatch.functions.moments import alias_columns
from spendwatch.functions.scores import MERGE_MARGIN, exceeds_with_margin, abs_score
from spendwatch.operators.baselines import ClosedWindow, BaselinePolicy, with_baselines
from spendwatch.operators.ordered import OrderedScan
from spendwatch.operators.panes import PANE_KEY, pane_summaries, with_pane
from spendwatch.operators.scoring import (
    attach_baselines,
    exceeds_limit,
    score_against,
    score_events,
)
from spendwatch.schemas import TRANSACTION_KEY
from spendwatch.sources.folders import materialize

LABEL = "injected_anomaly"
_OUTCOMES = ["tp", "fp", "fn", "tn"]

# Exclusive upper bounds on a user's median amount. The first match applies, otherwise "high".
SPENDING_LEVELS = {"low": 20.0, "middle": 100.0}


def not_labelled_outlier() -> Column:
    """Return a predicate matching events that are labelled normal or have no label."""
    return ~col(LABEL).eqNullSafe(True)


def _confusion_counts(flagged: Column) -> list[Column]:
    label = col(LABEL)
    conditions = [
        flagged & label,
        flagged & ~label,
        ~flagged & label,
        ~flagged & ~label,
    ]
    return [
        count_if(condition).alias(name)
        for name, condition in zip(_OUTCOMES, conditions)
    ]


def _with_precision_recall(counts: DataFrame) -> DataFrame:
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return counts.withColumns(
        {
            "precision_score": try_divide(tp, tp + fp),
            "recall_score": try_divide(tp, tp + fn),
        }
    )


def _aggregate_per_candidate(
    scored: DataFrame,
    name: str,
    aggregates: Mapping[object, Sequence[Column]],
    *keys: str,
) -> DataFrame:
    """Return one row of aggregates per group and candidate, identified by the column ``name``."""
    rows = [
        struct(lit(candidate).alias(name), *columns)
        for candidate, columns in aggregates.items()
    ]
    return (
        scored.groupBy(*keys)
        .agg(array(*rows).alias("rows"))
        .select(*keys, inline("rows"))
    )


def evaluate_flags(events: DataFrame, flags: DataFrame) -> DataFrame:
    """Compute precision and recall for stored flags, which have no label. Each event counts once.

    Events and flags are matched with a union and aggregation, so duplicates on either side are
    combined before the shuffle and cannot fan out as they would in a join.
    """
    transactions = (
        events.select(*TRANSACTION_KEY, LABEL, lit(False).alias("flag"))
        .unionByName(flags.select(*TRANSACTION_KEY, lit(True).alias("flag")), True)
        .groupBy(*TRANSACTION_KEY)
        .agg(
            bool_or("flag").alias("flag"),
            count_if(col(LABEL)).alias("outliers"),
            count_if(~col(LABEL)).alias("normal"),
        )
    )
    flag = col("flag")
    cases = [
        (flag, "outliers"),
        (flag, "normal"),
        (~flag, "outliers"),
        (~flag, "normal"),
    ]
    counts = [
        coalesce(F.sum(when(condition, col(count_column))), lit(0)).alias(name)
        for name, (condition, count_column) in zip(_OUTCOMES, cases)
    ]
    return _with_precision_recall(transactions.agg(*counts))


def evaluate_by_threshold(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute precision and recall for ``z_score`` at each threshold."""
    aggregates = {
        float(t): _confusion_counts(exceeds_with_margin(col("z_score"), t))
        for t in thresholds
    }
    return _with_precision_recall(
        _aggregate_per_candidate(scored, "threshold", aggregates)
    )


def _detector_counts(
    events: DataFrame,
    policies: Mapping[str, BaselinePolicy],
    threshold: float,
    limit: float,
    *keys: str,
) -> DataFrame:
    predictions = {name: exceeds_with_margin(col(name), threshold) for name in policies}
    predictions["fixed_amount"] = exceeds_limit(limit)
    aggregates = {
        name: _confusion_counts(flagged) for name, flagged in predictions.items()
    }
    return _aggregate_per_candidate(
        score_events(events, policies), "detector", aggregates, *keys
    )


def evaluate_by_detector(
    events: DataFrame,
    policies: Mapping[str, BaselinePolicy],
    threshold: float,
    limit: float,
) -> DataFrame:
    """Compute precision and recall for each named policy and for the fixed amount ``limit``."""
    return _with_precision_recall(_detector_counts(events, policies, threshold, limit))


def evaluate_by_spending_level(
    events: DataFrame,
    profiles: DataFrame,
    policies: Mapping[str, BaselinePolicy],
    threshold: float,
    limit: float,
) -> DataFrame:
    """Compute the `evaluate_by_detector` metrics per spending level, based on user profiles."""
    level = when(col("mu").isNull(), "unknown")
    for name, upper_bound in SPENDING_LEVELS.items():
        level = level.when(exp("mu") < upper_bound, name)
    return _with_precision_recall(
        _detector_counts(events, policies, threshold, limit, "user_id")
        .join(profiles.select("user_id", "mu"), "user_id", "left")
        .groupBy("detector", level.otherwise("high").alias("spending_level"))
        .agg(*(F.sum(name).alias(name) for name in _OUTCOMES))
    )


def evaluate_by_window_length(
    events: DataFrame, window_seconds: Sequence[int], slide: timedelta, threshold: float
) -> DataFrame:
    """Compute precision, recall and the scored event count for each closed window length."""
    policies = {
        f"z_{length}": ClosedWindow(timedelta(seconds=length), slide)
        for length in window_seconds
    }
    aggregates = {
        length: [
            count(f"z_{length}").alias("scored_count"),
            *_confusion_counts(exceeds_with_margin(col(f"z_{length}"), threshold)),
        ]
        for length in window_seconds
    }
    return _with_precision_recall(
        _aggregate_per_candidate(
            score_events(events, policies), "window_seconds", aggregates
        )
    )


def evaluate_by_baseline_size(
    events: DataFrame,
    policy: BaselinePolicy,
    min_sizes: Sequence[int],
    threshold: float,
) -> DataFrame:
    """Compute precision, recall and the scored event count for each minimum baseline size."""
    is_outlier = exceeds_with_margin(score_against("baseline"), threshold)
    aggregates = {}
    for min_size in min_sizes:
        has_min_size = col("baseline.n") >= min_size
        aggregates[min_size] = [
            count_if(has_min_size).alias("scored_count"),
            *_confusion_counts(is_outlier & has_min_size),
        ]
    with_baseline = attach_baselines(events, {"baseline": policy})
    return _with_precision_recall(
        _aggregate_per_candidate(with_baseline, "min_baseline_count", aggregates)
    )


def threshold_curve(scored: DataFrame, decimals: int) -> DataFrame:
    """Compute precision, recall and false positive rate at each rounded absolute score.

    Each score level is treated as an inclusive threshold.
    """
    # The margin makes halfway scores round up regardless of floating-point error.
    level = F.round(abs_score(col("z_score")) + (MERGE_MARGIN - 1), decimals)
    level_counts = (
        scored.where(col(LABEL).isNotNull())
        .groupBy(level.alias("score_level"))
        .agg(
            count_if(col(LABEL)).alias("outliers"),
            count_if(~col(LABEL)).alias("normal"),
        )
    )
    descending_scan = OrderedScan(
        [], desc("score_level"), -log_bin(col("score_level"), 64)
    )
    tp, fp = col("tp"), col("fp")
    return descending_scan.sums(
        materialize(level_counts), {"tp": col("outliers"), "fp": col("normal")}
    ).select(
        "score_level",
        tp,
        fp,
        try_divide(tp, tp + fp).alias("precision_score"),
        try_divide(tp, "tp_total").alias("recall_score"),
        try_divide(fp, "fp_total").alias("false_alarm_rate"),
    )


def tune_threshold(
    scored: DataFrame, split_time: datetime, candidates: range, default: int
) -> DataFrame:
    """Evaluate the default and best integer thresholds on a train/test split at ``split_time``.

    The best candidate has the highest F1 before ``split_time``; ties go to the lowest threshold.
    Events are grouped by the highest threshold that flags them, leaving one row per integer.
    """
    max_threshold = max(*candidates, default)
    capped_score = least(
        abs_score(col("z_score")) / MERGE_MARGIN, lit(max_threshold + 1.0)
    )
    is_train = col("event_time") < lit(to_utc(split_time))
    conditions = {
        f"{data_split}_{class_name}": in_split & has_label
        for data_split, in_split in (("train", is_train), ("test", ~is_train))
        for class_name, has_label in (("outliers", col(LABEL)), ("normal", ~col(LABEL)))
    }
    counts = scored.groupBy((ceil(capped_score) - 1).alias("threshold")).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    all_thresholds = scored.sparkSession.range(
        -1, max_threshold + 1, numPartitions=1
    ).toDF("threshold")
    histogram = all_thresholds.join(counts, "threshold", "left").fillna(0)

    cumulative_frame = Window.orderBy(desc("threshold"))
    full_frame = cumulative_frame.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_metrics(data_split: str) -> Column:
        outliers = F.sum(f"{data_split}_outliers")
        normal = F.sum(f"{data_split}_normal")
        tp = outliers.over(cumulative_frame)
        fp = normal.over(cumulative_frame)
        fn = outliers.over(full_frame) - tp
        tn = normal.over(full_frame) - fp
        fields = {
            "data_split": lit(data_split),
            "threshold": col("threshold").cast("int"),
            **dict(zip(_OUTCOMES, (tp, fp, fn, tn))),
            "f1_score": when(tp > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(0.0),
        }
        return struct(*alias_columns(fields))

    threshold = col("threshold")
    results = col("results")
    is_candidate = threshold.between(min(candidates), max(candidates))
    ranking_key = when(is_candidate, struct(results[0]["f1_score"], -threshold))
    return (
        histogram.withColumn(
            "results", array(compute_metrics("train"), compute_metrics("test"))
        )
        .agg(
            F.max(when(threshold == default, results)).alias("default"),
            max_by(results, ranking_key).alias("tuned"),
        )
        .unpivot([], ["default", "tuned"], "setting", "results")
        .select("setting", inline(results))
    )


def missed_outliers(
    events: DataFrame, policy: BaselinePolicy, threshold: float
) -> DataFrame:
    """Return the policy's false negatives, each with its ``cause``."""
    panes = pane_summaries(events, policy.slide, count_if(col(LABEL)).alias("outliers"))
    baselines = (
        with_baselines(panes, {"baseline": policy}, tallies=["outliers"])
        .where(col("outliers") > 0)
        .select(*PANE_KEY, "baseline")
    )
    baseline = col("baseline")
    score = score_against("baseline")
    cause = (
        when(baseline.isNull(), "no_baseline")
        .when(coalesce(baseline["stddev"], lit(0.0)) == 0, "flat_baseline")
        .when(baseline["outliers"] > 0, "masked")
        .otherwise("too_small")
    )
    return (
        with_pane(events.where(col(LABEL)), policy.slide)
        .join(baselines, PANE_KEY)
        .where(~exceeds_with_margin(score, threshold))
        .select(
            *TRANSACTION_KEY,
            coalesce(baseline["n"], lit(0)).alias("baseline_count"),
            score.alias("z_score"),
            cause.alias("cause"),
        )
    )
