"""Test the stroke models against their mathematical definitions and on held-out patients."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyforge.models import forest
from tallyforge.models.examples import cached_examples, score_table
from tallyforge.models.forest import FOREST_GRID, fit_forest, tune_forest
from tallyforge.models.logistic import LOGISTIC_GRID, fit_logistic, tune_logistic
from tallyforge.models.tuning import ConfusionCounts, tune
from tallyforge.plans.risk import classifiers, features
from tests.support import pairwise_auc, collect_rows, write_tables


@pytest.fixture(scope="module")
def examples(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    return classifiers.prepare_examples(
        features.load_patients(spark, sample_dir), output_dir
    )


def test_train_test_split_is_disjoint_and_complete(spark, sample_dir):
    split_rows = collect_rows(
        features.risk_random_split(spark, sample_dir), "patient_id"
    )
    patients = collect_rows(features.load_patients(spark, sample_dir), "patient_id")
    assert [row["patient_id"] for row in split_rows] == [
        row["patient_id"] for row in patients
    ]
    test_count = sum(row["split"] == "test" for row in split_rows)
    assert abs(test_count - len(split_rows) / 5) <= 2 * len(split_rows) ** 0.5


def test_logistic_fit_minimises_objective_and_scores_unlabelled_patients(
    spark, sample_dir
):
    feature_rows = collect_rows(features.risk_feature_table(spark, sample_dir))
    labelled = [row for row in feature_rows if row["stroke"] in (0, 1)]
    x, y = (
        np.array([row[name] for row in labelled]) for name in ("features", "stroke")
    )
    std = x.std(axis=0, ddof=1)
    x_scaled = (x - x.mean(axis=0)) / np.where(std, std, 1)

    def compute_objective(z, b):
        return np.mean(np.logaddexp(0, z) - y * z) + 0.01 * np.sum(
            0.25 * abs(b) + 0.375 * b * b
        )

    intercept, b = 0.0, np.zeros(x.shape[1])
    for _ in range(3000):
        errors = 1 / (1 + np.exp(-intercept - x_scaled @ b)) - y
        b_updated = b - x_scaled.T @ errors / len(y) - 0.0075 * b
        intercept, b = intercept - errors.mean(), b_updated - b_updated.clip(
            -0.0025, 0.0025
        )

    terms = collect_rows(classifiers.risk_logistic_fit(spark, sample_dir))
    fitted_intercept, *fitted_coefs = (row["coefficient"] for row in terms)
    assert [row["term"] for row in terms] == ["intercept", *features.FEATURE_COLUMNS]
    assert terms[0]["objective"] == pytest.approx(
        compute_objective(fitted_intercept + x @ fitted_coefs, fitted_coefs * std)
    )
    assert terms[0]["objective"] == pytest.approx(
        compute_objective(intercept + x_scaled @ b, b)
    )

    features_by_id = {row["patient_id"]: row["features"] for row in feature_rows}
    for row in collect_rows(classifiers.risk_score_unlabelled(spark, sample_dir)):
        assert (
            row["complete"]
            == (row["patient_id"] in features_by_id)
            == (row["probability"] is not None)
        )
        if row["complete"]:
            z = fitted_intercept + np.dot(
                features_by_id[row["patient_id"]], fitted_coefs
            )
            assert row["probability"] == pytest.approx(1 / (1 + np.exp(-z)))


def test_single_class_input_produces_no_model(spark, tmp_path):
    # Synthetic patient records.
    record = dict.fromkeys(features.NUMERIC_COLUMNS, 1) | dict.fromkeys(
        features.CATEGORICAL_COLUMNS, "a"
    )
    patients = [
        record | {"patient_id": n, "stroke": label}
        for n, label in enumerate([0, 0, 7, None])
    ]
    input_dir = write_tables(tmp_path, patients=patients)
    assert classifiers.risk_logistic_fit(spark, input_dir).isEmpty()
    assert classifiers.risk_score_unlabelled(spark, input_dir).collect() == [
        (3, True, None, None)
    ]


def test_forest_scores_are_consistent_and_meet_held_out_auc_threshold(
    spark, sample_dir
):
    rows = collect_rows(classifiers.risk_forest_scores(spark, sample_dir))
    raw_scores, probabilities = (
        np.array([row[n] for row in rows]) for n in ("raw_prediction", "probability")
    )
    assert np.allclose(raw_scores / 20, probabilities) and np.allclose(
        probabilities.sum(axis=1), 1
    )
    assert [row["prediction"] for row in rows] == probabilities.argmax(axis=1).tolist()
    held_out = [
        (row["probability"][1], row["stroke"]) for row in rows if row["split"] == "test"
    ]
    assert pairwise_auc(*zip(*held_out)) >= 0.75


def test_logistic_probabilities_equal_sigmoid_of_raw_predictions(spark, sample_dir):
    rows = collect_rows(classifiers.risk_held_out_scores(spark, sample_dir))
    logits, probabilities = (
        np.array([row[n][1] for row in rows]) for n in ("raw_prediction", "probability")
    )
    assert np.allclose(1 / (1 + np.exp(-logits)), probabilities)
    assert pairwise_auc(probabilities, [row["stroke"] for row in rows]) >= 0.75


def test_node_table_predictions_match_fitted_forest(spark, examples):
    with cached_examples(examples, "patient_id") as train_df:
        model = fit_forest(train_df, seed=1, max_depth=8, num_trees=5)
    x = np.array([row["features"] for row in collect_rows(examples, "patient_id")])
    blocks = forest.iter_tree_blocks(
        forest.extract_node_table(spark, model), model.totalNumNodes // 2
    )
    votes = sum(block.votes(x, [(5, 8), (1, 8), (1, 2)]) for block in blocks)
    probabilities = votes / forest.VOTE_SCALE / [5, 1, 1]
    for column, fitted_model in enumerate([model, model.trees[0]]):
        scored_rows = collect_rows(score_table(examples, fitted_model), "patient_id")
        assert np.allclose(
            probabilities[:, column], [row["probability"][1] for row in scored_rows]
        )
    assert 1 < len(set(probabilities[:, 2])) <= 4


def test_grid_search_results_are_independent_of_block_size(examples):
    grid = {"max_depth": (3, 7), "num_trees": (2, 4)}
    single_block_results, per_tree_results = (
        collect_rows(
            tune_forest(examples, "patient_id", 1, grid, block_nodes).candidates
        )
        for block_nodes in (10**6, 1)
    )
    assert single_block_results == per_tree_results


def test_concurrent_forest_fits_decrease_with_row_count():
    assert [
        forest.estimate_concurrent_fits(FOREST_GRID, n) for n in (10**4, 10**5, 10**9)
    ] == [8, 2, 1]


def test_reusing_fits_across_tolerances_matches_separate_fits(examples):
    grid = {"max_iter": (2, 60), "tol": (1e-6, 0.05, 1e-3)}
    shared_result = tune_logistic(examples, "patient_id", 1, grid)
    separate_result = tune(examples, "patient_id", fit_logistic, grid, 1)
    assert collect_rows(shared_result.candidates) == collect_rows(
        separate_result.candidates
    )


def test_weighted_f1_matches_known_values():
    assert float(ConfusionCounts(tp=2, fp=2, tn=3, fn=1).weighted_f1) == pytest.approx(
        0.630952, abs=1e-6
    )
    assert ConfusionCounts(0, 0, 0, 0).weighted_f1 == 0


@pytest.mark.parametrize(
    ("query", "grid"),
    [
        (classifiers.risk_logistic_tuning, LOGISTIC_GRID),
        (classifiers.risk_forest_tuning, FOREST_GRID),
    ],
)
def test_grid_candidates_are_evaluated_on_same_validation_set(
    spark, sample_dir, query, grid
):
    rows_by_params = {
        tuple(row[name] for name in grid): row
        for row in collect_rows(query(spark, sample_dir))
    }
    candidates = [
        rows_by_params.pop(params) for params in itertools.product(*grid.values())
    ]
    assert not rows_by_params
    assert (
        len({(row["tp"] + row["fn"], row["fp"] + row["tn"]) for row in candidates}) == 1
    )
    best = max(candidates, key=lambda row: row["weighted_f1"])
    assert [row for row in candidates if row["chosen"]] == [best]


def test_report_metrics_match_held_out_scores(spark, sample_dir, tmp_path):
    patients_df = features.load_patients(spark, sample_dir)
    grids = {"reg_param": (0.01, 0.1), "max_iter": (10,)}, {"max_depth": (3, 5)}
    report = collect_rows(
        classifiers.build_model_report(patients_df, str(tmp_path), 42, *grids), "model"
    )
    assert [row["model"] for row in report] == ["logistic_regression", "random_forest"]
    scores_df = spark.read.parquet(f"{tmp_path}/held_out_scores")
    for row in report:
        held_out = collect_rows(scores_df.filter(col("model") == row["model"]))
        auc = pairwise_auc(
            *zip(*((pred["probability"][1], pred["label"]) for pred in held_out))
        )
        assert row["train_rows"] + len(held_out) == row["patients"]
        assert sum(row[name] for name in ConfusionCounts._fields) == len(held_out)
        assert row["accuracy"] == round((row["tp"] + row["tn"]) / len(held_out), 4)
        assert row["roc_auc"] == pytest.approx(auc, abs=1e-4) and auc >= 0.75
        rescored = collect_rows(
            classifiers.score_with_tuned(patients_df, str(tmp_path), row["model"])
        )
        probability_by_id = {
            pred["patient_id"]: pred["probability"] for pred in rescored
        }
        assert all(
            probability_by_id[pred["patient_id"]] == pred["probability"][1]
            for pred in held_out
        )
        assert all(
            pred["complete"] == (pred["prediction"] is not None) for pred in rescored
        )
    stored_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("features", "incomplete")
    ]
    assert sum(df.count() for df in stored_dfs) == patients_df.count()
