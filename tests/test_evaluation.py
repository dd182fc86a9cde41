"""Test evaluation metrics against reference SQL, MLlib and their mathematical definitions."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tallyforge.operators import metrics
from tallyforge.operators.history import aggregate_best_metrics
from tallyforge.plans.evaluation import predictions, runs
from tallyforge.plans.evaluation import sql as expected
from tallyforge.sources.scratch import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    pairwise_auc,
    collect_rows,
    parametrize_sql_cases,
    write_tables,
)

REPORTS = {
    predictions.eval_confusion_matrix: expected.CONFUSION_MATRIX,
    predictions.eval_weighted_metrics: expected.WEIGHTED_METRICS,
    predictions.eval_cross_entropy: expected.CROSS_ENTROPY,
    predictions.eval_roc_curve: expected.ROC_CURVE,
    predictions.eval_roc_auc: expected.ROC_AUC,
    predictions.roc_inputs: expected.ROC_INPUTS,
    predictions.model_accuracy: expected.ACCURACY,
    predictions.model_precision: expected.WEIGHTED_PRECISION,
    predictions.model_f1: expected.WEIGHTED_F1,
    runs.history_best_values: expected.BEST_METRICS,
    runs.history_best_run: expected.BEST_RUNS,
    runs.history_epoch_upsert: expected.LATEST_EPOCHS,
}


@parametrize_sql_cases(REPORTS)
def test_matches_sql(spark, data_dir, tmp_path, query, sql):
    for input_dir in (
        data_dir,
        write_tables(tmp_path, prediction_log=[], epoch_log=[]),
    ):
        assert_matches_sql(query(spark, input_dir), input_dir, sql)


def test_weighted_metrics_match_mllib(spark):
    rng = np.random.default_rng(0)
    rows = zip(rng.integers(0, 4, 200) * 1.0, rng.integers(1, 5, 200) * 1.0)
    df = create_small_dataframe(spark, rows, "label double, prediction double")
    (actual,) = collect_rows(
        metrics.weighted_metrics(metrics.count_outcomes(df, []), [])
    )
    mllib_names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_f1": "f1",
    }
    for column, mllib_name in mllib_names.items():
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_name)
        assert actual[column] == pytest.approx(evaluator.evaluate(df))


@pytest.mark.parametrize(("kind", "label"), [("int", 1), ("array<double>", [0.0, 1.0])])
def test_loss_accepts_class_indices_or_one_hot_labels(spark, kind, label):
    df = create_small_dataframe(
        spark, [(label, [0.75, 0.25])], f"label {kind}, probability array<double>"
    )
    assert metrics.with_loss(df).first().loss == pytest.approx(np.log(4))


def test_roc_auc_is_invariant_to_choice_of_positive_class(spark):
    scores = [0.9, 0.6, 0.4, 0.8, 0.7, 0.4, 0.2, 0.1]
    rows = [
        ("m", int(n < 3), [1 - score, score], score) for n, score in enumerate(scores)
    ]
    df = create_small_dataframe(
        spark, rows, "model string, label int, probability array<double>, p double"
    )
    (actual,) = collect_rows(
        metrics.roc_auc(metrics.build_score_label_pairs(df), ["model"])
    )
    mllib_auc = BinaryClassificationEvaluator(rawPredictionCol="p", numBins=0).evaluate(
        df
    )
    assert actual["roc_auc"] == pytest.approx(0.7) == mllib_auc


def test_exact_and_approx_auc_handle_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(1)
    is_positive = rng.random(4000) < 0.3
    signal = rng.normal(size=4000) + is_positive
    scores_by_model = {
        "constant": signal * 0,
        "crowded": 1 - 1e-9 * np.exp(-signal),
        "tied": signal.round(),
    }
    rows = [
        (m, s, p)
        for m, scores in scores_by_model.items()
        for s, p in zip(scores, is_positive.tolist())
    ]
    rows.append(("unary", 0.5, True))
    pairs_df = create_small_dataframe(
        spark, rows, "m string, score double, positive boolean"
    )
    expected_aucs = [
        pairwise_auc(scores, is_positive) for scores in scores_by_model.values()
    ]
    for auc_fn, tolerance in (
        (metrics.roc_auc, 1e-12),
        (metrics.approx_roc_auc, 0.002),
    ):
        *actual, single_class_row = collect_rows(auc_fn(pairs_df, ["m"]), "m")
        assert [row["roc_auc"] for row in actual] == pytest.approx(
            expected_aucs, abs=tolerance
        )
        assert {row["positives"] for row in actual} == {is_positive.sum()}
        assert single_class_row == {
            "m": "unary",
            "positives": 1,
            "negatives": 0,
            "roc_auc": None,
        }


def test_best_metrics_may_come_from_different_epochs(spark):
    rows = [(1, 0.6, 0.7, 0.45, 0.78), (2, np.nan, np.nan, 0.48, 0.82)]
    rows.append((3, 0.25, 0.92, np.inf, None))
    schema = (
        "epoch int, loss double, accuracy double, val_loss double, val_accuracy double"
    )
    assert aggregate_best_metrics(
        create_small_dataframe(spark, rows, schema)
    ).first() == (3, 0.92, 0.82, 0.25, 0.45)
