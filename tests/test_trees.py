"""Tests for random forests trained on the executors, using synthetic examples."""

import threading
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tallyforge.models import forest, trees
from tallyforge.models.examples import cached_examples, score_table
from tallyforge.models.forest import Forest, fit_forest, tune_forest
from tests.support import collect_rows


@pytest.fixture(scope="module")
def examples(spark):
    x = np.random.default_rng(0).normal(size=(600, 6))
    labels = (x[:, 0] + x[:, 1] ** 2 + x[:, 5] / 3 > 1).astype(np.int32)
    columns = {"key": np.arange(600), "label": labels, "features": x[:, :5].tolist()}
    return spark.createDataFrame(pa.table(columns))


def test_grid_search_does_not_fit_forests_on_driver(examples, tmp_path, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("grown by MLlib")
    )
    model = tune_forest(
        examples, "key", 1, {"max_depth": (1, 20), "num_trees": (3,)}
    ).model
    scored = collect_rows(score_table(examples, model), "key")
    assert np.mean([row["prediction"] == row["label"] for row in scored]) > 0.9
    model.save(f"{tmp_path}/model")
    small_block_model = Forest(Forest.load(f"{tmp_path}/model").nodes, block_nodes=1)
    assert collect_rows(score_table(examples, small_block_model), "key") == scored


def test_forest_is_independent_of_partitioning_and_branch_size(examples):
    baseline, distributed = (
        collect_rows(
            trees.fit_trees(df, 1, 5, 16, 3, "entropy", 2, branch_rows), "tree", "id"
        )
        for df, branch_rows in ((examples, 10**6), (examples.repartition(3), 100))
    )
    assert baseline == distributed and 31 <= max(node["id"] for node in baseline) < 63


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
@pytest.mark.parametrize("min_leaf_rows", [1, 7])
def test_every_node_uses_best_valid_split(impurity, min_leaf_rows):
    binned = np.random.default_rng(1).integers(
        [0] * 6 + [1], [8] * 5 + [2, 4], (300, 7), np.uint8
    )
    splitter = trees._NodeSplitter(
        np.tile(np.arange(8.0), (5, 1)), 1, 6, 2, impurity, min_leaf_rows
    )
    nodes = pa.concat_tables(map(pa.table, splitter.branch(0, 0, binned))).to_pylist()

    def weighted_impurity(rows):
        p = np.unique(rows[:, 5], return_counts=True)[1] / len(rows)
        return len(rows) * (1 - p @ p if impurity == "gini" else -p @ np.log(p))

    def split_rows(rows, feature, threshold):
        return rows[rows[:, feature] <= threshold], rows[rows[:, feature] > threshold]

    pending_rows = {0: binned.repeat(binned[:, 6], axis=0)}
    for node in nodes:
        rows = pending_rows.pop(node["id"])
        features = (
            splitter.candidates(0, np.array([node["id"]]))[:, 0]
            if node["id"] < 63
            else []
        )
        splits = [
            split_rows(rows, feature, threshold)
            for feature in features
            for threshold in range(8)
        ]
        valid_splits = [
            [rows],
            *(split for split in splits if min(map(len, split)) >= min_leaf_rows),
        ]
        chosen_split = [rows]
        if node["left_id"] != node["id"]:
            chosen_split = split_rows(rows, node["feature"], node["threshold"])
            pending_rows[node["left_id"]], pending_rows[node["right_id"]] = chosen_split
        min_impurity = min(sum(map(weighted_impurity, split)) for split in valid_splits)
        assert (
            sum(map(weighted_impurity, chosen_split)) == pytest.approx(min_impurity)
            and len(rows) >= min_leaf_rows
        )
        assert node["vote"] / trees.VOTE_SCALE == pytest.approx(rows[:, 5].mean())
    assert not pending_rows and len(nodes) > 15


def test_loads_forest_saved_by_mllib(examples, tmp_path):
    with cached_examples(examples, "key") as cached_df:
        mllib_model = fit_forest(cached_df, 1, num_trees=3)
    mllib_model.save(f"{tmp_path}/model")
    before, after = (
        [
            row["probability"]
            for row in collect_rows(score_table(examples, model), "key")
        ]
        for model in (mllib_model, Forest.load(f"{tmp_path}/model"))
    )
    assert np.allclose(before, after)


def test_grid_search_shuffles_once_for_all_leaf_sizes(examples):
    def evaluate_candidates(*leaf_sizes):
        grid = {"max_depth": (2, 8), "num_trees": (3,), "min_leaf_rows": leaf_sizes}
        candidates_df = tune_forest(examples, "key", 1, grid).candidates
        return collect_rows(candidates_df.drop("chosen"), "min_leaf_rows", "max_depth")

    with mock.patch.object(
        trees, "_grow_branches", wraps=trees._grow_branches
    ) as shuffle_spy:
        joint_results = evaluate_candidates(40, 1)
    assert shuffle_spy.call_count == 2, "one for the search and one for its winner"
    assert joint_results == evaluate_candidates(1) + evaluate_candidates(40)


@pytest.mark.parametrize("branch_rows", [10**6, 100])
def test_jointly_fitted_forests_match_separate_fits(examples, branch_rows):
    fit_args = (examples, 1, 6, 16, 3, "gini")
    leaf_sizes = (60, 1, 200, 9, 25)
    joint_fits = trees.grow_leaf_sizes(*fit_args, leaf_sizes, branch_rows)
    separate_fits = [
        collect_rows(trees.fit_trees(*fit_args, size), "tree", "id")
        for size in leaf_sizes
    ]
    assert [collect_rows(nodes, "tree", "id") for nodes in joint_fits] == separate_fits
    assert len(set(map(len, separate_fits))) == len(leaf_sizes)


def test_large_grid_search_fits_parameter_groups_concurrently(examples, monkeypatch):
    barrier = threading.Barrier(2, timeout=60)

    def fit_after_barrier(*args):
        barrier.wait()
        return trees.grow_leaf_sizes(*args)

    monkeypatch.setattr(forest, "_GROWING_NODES", 1)
    monkeypatch.setattr(forest, "grow_leaf_sizes", fit_after_barrier)
    search = tune_forest(examples, "key", 1, {"max_bins": (4, 8), "num_trees": (2,)})
    assert search.candidates.count() == 2


def test_scoring_stops_once_all_rows_reach_a_leaf():
    feature_spy = mock.Mock(wraps=np.zeros(3, np.int32))
    stump = map(np.array, ([0.5, 0, 0], [1, 1, 2], [2, 1, 2], [5, 1, 9]))
    block = forest.TreeBlock(np.array([0]), np.array([0]), feature_spy, *stump)
    votes = block.votes(
        np.array([[0.5], [0.6], [np.nan]]), [(1, 30), (1, 0), (1, 1), (1, 9)]
    )
    assert votes.tolist() == [[1, 5, 1, 1], [9, 5, 9, 9], [9, 5, 9, 9]]
    assert feature_spy.take.call_count == 2


def test_grid_search_uses_same_partition_count_as_single_fit(examples, monkeypatch):
    grid = {"max_depth": (2, 4, 6, 8), "num_trees": (2, 3)}
    single_task_results = collect_rows(tune_forest(examples, "key", 1, grid).candidates)
    monkeypatch.setattr("tallyforge.models.examples._LEAST_ROWS", 100)
    with mock.patch.object(
        forest, "judge_sizes", wraps=forest.judge_sizes
    ) as evaluate_spy:
        assert (
            collect_rows(tune_forest(examples, "key", 1, grid).candidates)
            == single_task_results
        )
    _, validation_df, *_ = evaluate_spy.call_args.args
    assert validation_df.rdd.getNumPartitions() == 6
