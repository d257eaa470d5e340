"""Test the supervised classifier for holdout performance and temporal data leakage."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from spendwatch.operators.classifier import with_features
from spendwatch.operators.evaluation import LABEL
from spendwatch.plans.defaults import HOLDOUT_START
from spendwatch.plans.inputs import read_archived_events
from spendwatch.plans.learning import learned_outlier_classifier
from tests.brute_force import compute_roc_auc
from tests.builders import timestamp_at, make_df, generate_payments
from tests.compare import assert_same_rows, collect_rows, collect_column


@pytest.fixture(scope="module")
def odd_scores(spark, odd_data):
    return learned_outlier_classifier(spark, odd_data)


def test_model_outperforms_amount_baseline_on_holdout(spark, small_data):
    scored_df = learned_outlier_classifier(spark, small_data).dropna(subset=LABEL)
    model_auc = compute_roc_auc(
        collect_rows(scored_df.select(LABEL, "outlier_probability"))
    )
    baseline_auc = compute_roc_auc(collect_rows(scored_df.select(LABEL, "amount")))
    assert model_auc >= baseline_auc + (1 - baseline_auc) / 4


def test_predicts_valid_probability_for_every_holdout_event(
    spark, odd_data, odd_scores
):
    holdout_df = read_archived_events(spark, odd_data).where(
        col("event_time") >= lit(HOLDOUT_START)
    )
    scored_events_df = odd_scores.drop("outlier_probability")
    assert_same_rows(scored_events_df, holdout_df.select(*scored_events_df.columns))
    assert all(
        0 <= value <= 1 for value in collect_column(odd_scores, "outlier_probability")
    )


def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, odd_data, odd_scores, folder
):
    label = when(col("event_time") < lit(HOLDOUT_START), col(LABEL)).otherwise(True)
    relabelled_df = (
        read_archived_events(spark, odd_data).withColumn(LABEL, label).repartition(3)
    )
    (folder / "transactions").write_rows(relabelled_df)
    rescored_df = learned_outlier_classifier(spark, folder.path)
    assert_same_rows(rescored_df.drop(LABEL), odd_scores.drop(LABEL))


def test_features_use_only_earlier_events(spark):
    events_df = make_df(spark, generate_payments(Random(6), 200, "ab", seconds=30_000))
    before_cutoff = col("event_time") < lit(timestamp_at(15_005))
    assert_same_rows(
        with_features(events_df).where(before_cutoff),
        with_features(events_df.where(before_cutoff)),
    )
