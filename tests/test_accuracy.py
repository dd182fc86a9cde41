"""Check that the fast-training models meet held-out metric thresholds on realistic data."""

import numpy as np
import pytest

from tallyforge.plans.risk.classifiers import risk_forest_scores
from tallyforge.plans.tweets import classifiers, heads
from tests.support import pairwise_auc, collect_rows


def test_risk_forest_meets_auc_threshold(spark, data_dir):
    test_df = risk_forest_scores(spark, data_dir).filter("split = 'test'")
    assert (
        pairwise_auc(*zip(*test_df.selectExpr("probability[1]", "stroke").collect()))
        >= 0.75
    )


def test_text_model_meets_accuracy_threshold(spark, data_dir):
    assert classifiers.text_model_report(spark, data_dir).first().val_accuracy >= 0.72


@pytest.mark.parametrize(
    ("query", "least"),
    [(classifiers.tweet_classifier_scores, 0.72), (heads.tweet_head_fit, 0.68)],
)
def test_tweet_classifiers_meet_accuracy_thresholds(spark, data_dir, query, least):
    rows = collect_rows(query(spark, data_dir).filter("split = 'validation'"))
    assert np.mean([row["prediction"] == row["target"] for row in rows]) >= least


def test_tweet_statistics_model_meets_auc_threshold(spark, data_dir):
    scores_df = classifiers.tweet_statistics_model(spark, data_dir).filter(
        "split = 'validation'"
    )
    assert (
        pairwise_auc(*zip(*scores_df.select("probability", "target").collect())) >= 0.65
    )
