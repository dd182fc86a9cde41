"""Tests for data-parallel training on synthetic data: gradients, aggregation, metrics, resuming."""

import dataclasses

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, reverse

from tallyforge.functions.matrices import (
    from_binary_array,
    softmax_rows,
    to_binary_array,
)
from tallyforge.models.epochs import epoch_file, train
from tallyforge.models.networks import Perceptron, BagOfTokensClassifier
from tallyforge.models.vectors import slice_vector, sum_vectors
from tallyforge.sources.tensors import tensors_from_arrow
from tests.support import inject_task_failures, collect_rows

TEXT_MODEL_PARAMS = {"token_ids": np.arange(12), "pad_id": 0, "width": 4}
NETWORK = BagOfTokensClassifier(**TEXT_MODEL_PARAMS, least_shard_rows=50)


@pytest.fixture(scope="module")
def examples(spark):
    return spark.range(300).selectExpr(
        "id AS key",
        "int(id % 2) AS label",
        "if(id % 5 = 0, 'validation', 'train') AS split",
        "array(1 + if(id % 7 = 0, 0, id % 2), 3 + id % 9, 0, 0) AS inputs",
    )


def weights_equal(first, second):
    return all(np.array_equal(first[name], second[name]) for name in first)


@pytest.mark.parametrize("network", [NETWORK, Perceptron()], ids=["text", "images"])
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 1, 0])
    token_indices = np.array(
        [[1, 5, 5, -1], [2, 3, -1, -1], [1, 11, 4, 2], [7, -1, -1, -1]]
    )
    inputs = token_indices if network.width == 4 else rng.random((4, network.width))
    weights = {
        n: v + rng.normal(0, 0.1, v.shape)
        for n, v in network.initial_weights(0).items()
    }

    def compute_loss(name, delta):
        logits = network.scores(weights | {name: weights[name] + delta}, inputs)
        return -np.log(softmax_rows(logits)[range(4), labels]).mean()

    gradients = network.gradients(weights, inputs, labels)
    assert gradients.keys() == weights.keys()
    for name, (gradient, rows) in gradients.items():
        direction = rng.normal(size=weights[name].shape)
        slope = (
            compute_loss(name, 1e-8 * direction) - compute_loss(name, -1e-8 * direction)
        ) / 2e-8
        assert slope == pytest.approx(
            (gradient * direction[rows]).sum(), rel=1e-3, abs=1e-5
        ), name


def test_history_is_independent_of_parallelism(examples, tmp_path, monkeypatch):
    histories = []
    for cores in (1, 4):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", cores)
        trained = train(
            examples.repartition(cores), NETWORK, 2, 1, f"{tmp_path}/{cores}"
        )
        histories.append(collect_rows(trained.history))
    assert histories[0] == histories[1]


@pytest.mark.parametrize("number_type", [np.int16, np.int64, np.float32])
def test_inputs_round_trip_through_binary_array(number_type):
    matrix = np.arange(-6, 6, dtype=number_type).reshape(4, 3)
    assert np.array_equal(
        from_binary_array(to_binary_array(matrix)[1:3], 3, number_type), matrix[1:3]
    )


def test_tree_aggregation_sums_sliced_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(11, 10))
    slices = [
        part for n, vector in enumerate(vectors) for part in slice_vector(n, vector, 4)
    ]
    slices_df = spark.createDataFrame(pa.Table.from_batches(slices))
    assert np.allclose(sum_vectors(slices_df, 11, 10, fan_in=3), vectors.sum(axis=0))


def test_resumed_run_matches_uninterrupted_run(examples, tmp_path):
    uninterrupted = train(examples, NETWORK, 4, 1, f"{tmp_path}/unbroken")
    train(examples, NETWORK, 2, 1, f"{tmp_path}/broken")
    # Resume with different partitioning and one injected failure per task.
    resumed = train(
        inject_task_failures(examples.repartition(5)),
        NETWORK,
        4,
        1,
        f"{tmp_path}/broken",
    )
    assert collect_rows(resumed.history) == collect_rows(uninterrupted.history)
    assert weights_equal(resumed.weights, uninterrupted.weights)


def test_rejects_checkpoints_from_different_examples_or_tokens(examples, tmp_path):
    train(examples, NETWORK, 1, 1, str(tmp_path))
    for other_examples, other_network in (
        (examples.withColumn("key", -col("key")), NETWORK),
        (examples.withColumn("inputs", reverse("inputs")), NETWORK),
        (examples, dataclasses.replace(NETWORK, token_ids=np.arange(12) * 2)),
    ):
        with pytest.raises(
            ValueError, match="another network, seed or set of examples"
        ):
            train(other_examples, other_network, 1, 1, str(tmp_path))


def test_epoch_metrics_match_checkpointed_weights(spark, examples, tmp_path):
    rows = collect_rows(examples)
    history = collect_rows(train(examples, NETWORK, 3, 1, str(tmp_path)).history)
    assert history[-1]["loss"] < history[0]["loss"]
    for metrics in history:
        checkpoint_df = spark.read.parquet(
            f"{tmp_path}/epochs/{epoch_file(metrics['epoch'])}"
        )
        weights = tensors_from_arrow(checkpoint_df.toArrow())
        for split, prefix in (("train", ""), ("validation", "val_")):
            inputs, labels = zip(
                *((r["inputs"], r["label"]) for r in rows if r["split"] == split)
            )
            probs = softmax_rows(
                NETWORK.scores(weights, NETWORK.piece_rows(np.array(inputs)))
            )
            loss = -np.log(probs[range(len(labels)), labels]).mean()
            assert metrics[f"{prefix}loss"] == pytest.approx(loss)
            assert metrics[f"{prefix}accuracy"] == np.mean(
                probs.argmax(axis=1) == labels
            )


def test_validation_rows_do_not_influence_the_weights(examples, tmp_path):
    flipped_df = examples.withColumn(
        "label", expr("if(split = 'train', label, 1 - label)")
    )
    baseline = train(examples, NETWORK, 2, 1, f"{tmp_path}/first")
    assert weights_equal(
        baseline.weights, train(flipped_df, NETWORK, 2, 1, f"{tmp_path}/other").weights
    )


def test_training_stops_at_target_accuracy_without_validation_rows(examples, tmp_path):
    train_df = examples.filter("split = 'train'")
    trained = train(train_df, NETWORK, 50, 1, str(tmp_path), target_accuracy=0.85)
    *earlier, last = collect_rows(trained.history)
    assert (
        all(metrics["accuracy"] < 0.85 for metrics in earlier)
        and last["accuracy"] >= 0.85
    )
    assert last["val_loss"] is None


def test_empty_training_set_raises(examples, tmp_path):
    with pytest.raises(ValueError, match="no labelled rows"):
        train(examples.filter("split <> 'train'"), NETWORK, 1, 1, str(tmp_path))
