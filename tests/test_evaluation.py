"""Test precision and recall on a dataset small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col, lit

from spendwatch.operators import evaluation
from tests.builders import timestamp_at, make_df, make_payment
from tests.compare import assert_same_rows, collect_rows

LABELS_AND_SCORES = [
    (True, 9.0),
    (True, 3.5),
    (True, None),
    (False, -4.0),
    (False, 1.0),
    (False, 0.0),
    (None, 50.0),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        make_payment(second, score, injected_anomaly=label)
        for second, (label, score) in enumerate(LABELS_AND_SCORES)
    ]
    return make_df(spark, rows).withColumns(
        {"z_score": col("amount"), "amount": lit(1.0)}
    )


def test_treats_null_scores_as_unflagged_and_excludes_null_labels(scored):
    assert_same_rows(
        evaluation.evaluate_by_threshold(scored, [3, 4, 10]),
        [
            (3.0, 2, 1, 1, 2, 2 / 3, 2 / 3),
            (4.0, 1, 0, 2, 3, 1.0, 1 / 3),
            (10.0, 0, 0, 3, 3, None, 0.0),
        ],
    )


def test_duplicate_flags_count_once_per_event(scored):
    flags_df = scored.where("abs(z_score) > 3")
    result_df = evaluation.evaluate_flags(scored, flags_df.union(flags_df))
    assert_same_rows(result_df, [(2, 1, 1, 2, 2 / 3, 2 / 3)])


def test_threshold_curve_counts_scores_at_or_above_each_level(scored):
    assert_same_rows(
        evaluation.threshold_curve(scored, decimals=0).select(
            "score_level", "tp", "fp", "false_alarm_rate"
        ),
        [(9.0, 1, 0, 0.0), (4.0, 2, 1, 1 / 3), (1.0, 2, 2, 2 / 3), (0.0, 3, 3, 1.0)],
    )


def test_tuning_selects_lowest_optimal_threshold_without_holdout_leakage(scored):
    results_df = evaluation.tune_threshold(
        scored.where("z_score != 3.5"), timestamp_at(4), range(2, 20), 3
    )
    tuned_df = results_df.where("setting = 'tuned'").select(
        "data_split", "threshold", "f1_score"
    )
    assert sorted(collect_rows(tuned_df)) == [("test", 4, 0.0), ("train", 4, 1.0)]
