"""Networks trained by ``epochs.train``: a classifier for encoded text and one for images."""

import dataclasses
import functools
import math
from typing import Self

import numpy as np

from tallyforge.functions.images import (
    MAX_PIXEL_VALUE,
    NUM_PIXELS,
    DEFAULT_AUGMENTATION_RANGE,
    AffineTransform,
    sample_transforms,
    resample,
)
from tallyforge.functions.subwords import MAX_LENGTH
from tallyforge.models.epochs import Gradient, Network, cross_entropy_gradient
from tallyforge.sources.tensors import Weights
from tallyforge.sources.vocabulary import PAD, Vocabulary

NUM_CLASSES = 10

# Above this many multiplications, OpenBLAS copies both matrices first. For a single mini-batch,
# the copy takes longer than the multiplication.
_SMALL_MATMUL_THRESHOLD = 1_000_000


@dataclasses.dataclass(frozen=True, kw_only=True)
class BagOfTokensClassifier(Network):
    """Softmax classifier over the sum of a text's per-token logits. Padding is masked out."""

    token_ids: np.ndarray = dataclasses.field(repr=False)
    pad_id: int
    classes: int = 2
    width: int = MAX_LENGTH
    batch_size: int = 16
    learning_rate: float = 0.01
    least_shard_rows: int = 512

    @classmethod
    def of(cls, vocabulary: Vocabulary, **settings) -> Self:
        """Create a classifier for texts encoded with ``vocabulary``."""
        token_to_id = vocabulary.ids
        return cls(
            token_ids=np.sort(list(token_to_id.values())),
            pad_id=token_to_id[PAD],
            **settings,
        )

    def piece_rows(self, inputs: np.ndarray) -> np.ndarray:
        """Map token IDs, which need not be consecutive, to kernel row indices (-1 for padding)."""
        return np.where(
            inputs == self.pad_id, -1, np.searchsorted(self.token_ids, inputs)
        )

    def view(self, inputs, keys, epoch, seed):
        return self.piece_rows(inputs)

    def initial_weights(self, seed):
        """Return zero-initialized weights with one kernel row per token."""
        kernel = np.zeros((len(self.token_ids), self.classes))
        return {"piece_bag/kernel": kernel, "piece_bag/bias": np.zeros(self.classes)}

    def scores(self, weights, features):
        token_logits = (
            weights["piece_bag/kernel"][features] * (features >= 0)[..., None]
        )
        return token_logits.sum(axis=1) + weights["piece_bag/bias"]

    def gradients(self, weights, features, labels):
        """Return sparse gradients for the batch's tokens, so cost is independent of vocabulary size."""
        logit_grads = cross_entropy_gradient(self.scores(weights, features), labels)
        example_indices, positions = np.nonzero(features >= 0)
        kernel_rows, inverse_indices = np.unique(
            features[example_indices, positions], return_inverse=True
        )
        kernel_grads = np.zeros((len(kernel_rows), self.classes), logit_grads.dtype)
        np.add.at(kernel_grads, inverse_indices, logit_grads[example_indices])
        return {
            "piece_bag/kernel": Gradient(kernel_grads, kernel_rows),
            "piece_bag/bias": Gradient(logit_grads.sum(axis=0)),
        }


@dataclasses.dataclass(frozen=True, kw_only=True)
class Perceptron(Network):
    """Multilayer perceptron with one ReLU hidden layer, mapping scaled pixels to ten digit classes.

    Each training epoch augments every image with a new random affine transform within ``spread``.
    """

    hidden: int = 64
    spread: AffineTransform = DEFAULT_AUGMENTATION_RANGE
    width: int = NUM_PIXELS
    batch_size: int = 32
    learning_rate: float = 0.003
    least_shard_rows: int = 256

    def view(self, inputs, keys, epoch, seed):
        if epoch is None:
            return inputs.astype(np.float32, copy=False) / MAX_PIXEL_VALUE
        augmented = resample(
            inputs, sample_transforms(keys, epoch, seed, self.spread).astype(np.float32)
        )
        augmented /= MAX_PIXEL_VALUE
        return augmented

    def tensor_shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each weight tensor. Kernels are [input, output]."""
        return {
            "hidden/kernel": (self.width, self.hidden),
            "hidden/bias": (self.hidden,),
            "output/kernel": (self.hidden, NUM_CLASSES),
            "output/bias": (NUM_CLASSES,),
        }

    def initial_weights(self, seed):
        """Return He-initialized kernels (random normal, scaled by fan-in) and zero biases."""
        rng = np.random.default_rng(seed % 2**64)
        return {
            name: rng.normal(0, (2 / shape[0]) ** 0.5 if len(shape) > 1 else 0, shape)
            for name, shape in self.tensor_shapes().items()
        }

    @staticmethod
    def _forward(
        weights: Weights, weighted_inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(weighted_inputs + weights["hidden/bias"], 0)
        return hidden, hidden @ weights["output/kernel"] + weights["output/bias"]

    def _pixel_ranges(self, features: np.ndarray) -> list[slice]:
        """Return one pixel slice for a small matmul, or two halves split at a multiple of 16."""
        if features.size * self.hidden <= _SMALL_MATMUL_THRESHOLD:
            return [slice(None)]
        split_index = 16 * math.ceil(self.width / 32)
        return [slice(split_index), slice(split_index, None)]

    def scores(self, weights, features):
        return self._forward(weights, features @ weights["hidden/kernel"])[1]

    def gradients(self, weights, features, labels):
        kernel = weights["hidden/kernel"]
        pixel_slices = self._pixel_ranges(features)
        weighted_inputs = functools.reduce(
            np.add,
            [
                features[:, pixel_slice] @ kernel[pixel_slice]
                for pixel_slice in pixel_slices
            ],
        )
        hidden, logits = self._forward(weights, weighted_inputs)
        logit_grads = cross_entropy_gradient(logits, labels)
        hidden_grads = (logit_grads @ weights["output/kernel"].T) * (hidden > 0)
        kernel_grads = np.empty(kernel.shape, hidden_grads.dtype)
        for pixel_slice in pixel_slices:
            np.matmul(
                features[:, pixel_slice].T, hidden_grads, out=kernel_grads[pixel_slice]
            )
        return {
            "hidden/kernel": Gradient(kernel_grads),
            "hidden/bias": Gradient(hidden_grads.sum(axis=0)),
            "output/kernel": Gradient(hidden.T @ logit_grads),
            "output/bias": Gradient(logit_grads.sum(axis=0)),
        }
