"""Test a single shard's training epoch against reference formulas on synthetic images."""

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tallyforge.functions.matrices import to_binary_array
from tallyforge.models import epochs, networks


def test_bulk_augmentation_trains_same_weights_as_per_batch_augmentation():
    keys = np.arange(256)
    network = networks.Perceptron()
    pixels = np.random.default_rng(0).integers(0, 256, (256, 784), np.uint8)
    columns = {
        "key": keys,
        "label": keys % 10,
        "training": keys >= 0,
        "inputs": to_binary_array(pixels),
    }
    weights = {
        name: v.astype(np.float32) for name, v in network.initial_weights(1).items()
    }
    with mock.patch.object(
        networks, "resample", wraps=networks.resample
    ) as resample_spy:
        actual = epochs._Shard(
            [pa.record_batch(columns)], np.uint8, 0, network, 1
        ).descend(weights, 1)
    assert resample_spy.call_count == 1

    first_moments = dict.fromkeys(weights, 0)
    second_moments = dict.fromkeys(weights, 0)
    shuffled_keys = np.random.default_rng([1, 1, 0]).permutation(keys)
    for step, batch in enumerate(shuffled_keys.reshape(8, 32), 1):
        step_size = network.learning_rate * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        inputs = network.view(pixels[batch], batch, 1, 1)
        for name, (gradient, _) in network.gradients(
            weights, inputs, batch % 10
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-7)
            )
    assert np.array_equal(
        actual / 256, np.concatenate([v.ravel() for v in weights.values()])
    )


def make_random_shard(num_images):
    keys = np.arange(num_images)
    network = networks.Perceptron()
    pixels = np.random.default_rng(0).integers(0, 256, (num_images, 784), np.uint8)
    columns = {
        "key": keys,
        "label": keys % 10,
        "training": keys >= 100,
        "inputs": to_binary_array(pixels),
    }
    weights = {
        name: v.astype(np.float32) for name, v in network.initial_weights(1).items()
    }
    return epochs._Shard([pa.record_batch(columns)], np.uint8, 0, network, 1), weights


def test_evaluation_scores_batches_in_bulk_and_includes_every_image():
    shard, weights = make_random_shard(1600)
    network = shard.network
    with mock.patch.object(
        networks.Perceptron, "scores", wraps=network.scores
    ) as scores_spy:
        actual = shard.measure(weights, 3)
    assert scores_spy.call_count == 3

    expected = []
    for keys, epoch in ((np.arange(100, 1600), 3), (np.arange(100), None)):
        inputs = network.view(shard.inputs[keys], keys, epoch, 1)
        exp_logits = np.exp(network.scores(weights, inputs).astype(np.float64))
        true_class_probs = exp_logits[range(len(keys)), keys % 10] / exp_logits.sum(
            axis=1
        )
        expected += [
            -np.log(true_class_probs).sum(),
            np.sum(exp_logits.argmax(axis=1) == keys % 10),
        ]
    assert actual == pytest.approx(expected)


def test_adam_step_updates_all_tensors_without_mutating_input_weights():
    shard, weights = make_random_shard(100 + 5 * 32)
    initial_weights = epochs._flatten_weights(weights)
    with mock.patch.object(epochs, "_adam_step", wraps=epochs._adam_step) as step_spy:
        shard.descend(weights, 1)
    assert [call.args[0].size for call in step_spy.call_args_list] == [
        len(initial_weights)
    ] * 5
    assert np.array_equal(epochs._flatten_weights(weights), initial_weights)
