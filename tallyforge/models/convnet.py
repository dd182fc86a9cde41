"""Batch inference with a pretrained seven-layer convolutional digit classifier."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyforge.functions.images import IMAGE_SHAPE
from tallyforge.models.networks import NUM_CLASSES
from tallyforge.sources.tensors import Weights


class ConvLayer(NamedTuple):
    """A convolution with a square kernel, followed by ReLU and batch normalization."""

    name: str
    size: int
    channels: int
    stride: int = 1
    padding: tuple[int, int] = (0, 0)


# The spatial size shrinks from 28 to 26, 24, 12, 10, 8, 4 and 1.
LAYERS = (
    ConvLayer("convnet/1", 3, 32),
    ConvLayer("convnet/2", 3, 32),
    ConvLayer("convnet/3", 5, 32, stride=2, padding=(1, 2)),
    ConvLayer("convnet/4", 3, 64),
    ConvLayer("convnet/5", 3, 64),
    ConvLayer("convnet/6", 5, 64, stride=2, padding=(1, 2)),
    ConvLayer("convnet/7", 4, 128),
)
_LAYER_TENSORS = ("kernel", "bias", "gamma", "beta", "mean", "variance")
_DENSE_KERNEL = "convnet/dense/kernel"
_DENSE_BIAS = "convnet/dense/bias"
_BATCH_NORM_EPSILON = 0.001

# Winograd minimal filtering (Lavin and Gray, 2016): transforming a 3 x 3 kernel and a 6 x 6 input
# tile along each axis gives a 4 x 4 output tile in 36 multiplications instead of 144.
_TILE_IN, _TILE_OUT = 6, 4
_WINOGRAD_INPUT_TRANSFORM = np.array(
    [
        [4.0, 0, -5, 0, 1, 0],
        [0, -4, -4, 1, 1, 0],
        [0, 4, -4, -1, 1, 0],
        [0, -2, -1, 2, 1, 0],
        [0, 2, -1, -2, 1, 0],
        [0, 4, 0, -5, 0, 1],
    ]
)
_WINOGRAD_KERNEL_TRANSFORM_1D = (
    np.array([[6, 0, 0], [-4, -4, -4], [-4, 4, -4], [1, 2, 4], [1, -2, 4], [0, 0, 24]])
    / 24
)
_WINOGRAD_KERNEL_TRANSFORM_2D = np.kron(
    _WINOGRAD_KERNEL_TRANSFORM_1D, _WINOGRAD_KERNEL_TRANSFORM_1D
)
_WINOGRAD_OUTPUT_TRANSFORM = np.array(
    [
        [1.0, 1, 1, 1, 1, 0],
        [0, 1, -1, 2, -2, 0],
        [0, 1, 1, 4, 4, 0],
        [0, 1, -1, 8, -8, 1],
    ]
)


def _conv2d(images: np.ndarray, kernel: np.ndarray, stride: int) -> np.ndarray:
    """Compute a 2D convolution. The image layout is [height, width, batch, channel]."""
    windows = sliding_window_view(images, kernel.shape[:2], axis=(0, 1))
    windows = windows[::stride, ::stride].transpose(0, 1, 2, 4, 5, 3)
    kernel = kernel.reshape(-1, kernel.shape[-1])
    output = np.empty((*windows.shape[:3], kernel.shape[1]))
    # Process one row at a time so the copied windows stay in the CPU cache.
    for row, out_row in zip(windows, output):
        np.matmul(
            row.reshape(-1, len(kernel)),
            kernel,
            out=out_row.reshape(-1, kernel.shape[1]),
        )
    return output


def _conv2d_winograd(images: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Compute ``_conv2d`` for a 3 x 3 kernel with stride 1 using the Winograd algorithm."""
    out_size, batch_size, (in_channels, out_channels) = (
        len(images) - 2,
        images.shape[2],
        kernel.shape[2:],
    )
    if padding := -out_size % _TILE_OUT:
        images = np.pad(images, [(0, padding), (0, padding), (0, 0), (0, 0)])
    padded_size = len(images)
    num_tiles = len(images) // _TILE_OUT

    def extract_tiles(values: np.ndarray) -> np.ndarray:
        return sliding_window_view(values, _TILE_IN, axis=-2)[..., ::_TILE_OUT, :, :].mT

    # Reuse one variable so each intermediate array is freed as soon as the next is computed.
    x = _WINOGRAD_INPUT_TRANSFORM @ extract_tiles(images.reshape(padded_size, -1))
    tiled_shape = (_TILE_IN, _TILE_IN, num_tiles, num_tiles, batch_size * in_channels)
    x = extract_tiles(x.reshape(num_tiles, _TILE_IN, padded_size, -1))
    x = np.matmul(
        _WINOGRAD_INPUT_TRANSFORM, x, out=np.empty(tiled_shape).transpose(2, 0, 3, 1, 4)
    )
    kernels = (_WINOGRAD_KERNEL_TRANSFORM_2D @ kernel.reshape(9, -1)).reshape(
        -1, in_channels, out_channels
    )
    x = x.transpose(1, 3, 0, 2, 4).reshape(len(kernels), -1, in_channels) @ kernels
    x = _WINOGRAD_OUTPUT_TRANSFORM @ x.reshape(_TILE_IN, -1)
    x = x.reshape(_TILE_OUT, _TILE_IN, num_tiles, num_tiles, -1).transpose(
        2, 0, 3, 1, 4
    )
    return (_WINOGRAD_OUTPUT_TRANSFORM @ x).reshape(
        padded_size - 2, padded_size - 2, batch_size, out_channels
    )[:out_size, :out_size]


def _apply_layer(layer: ConvLayer, weights: Weights, images: np.ndarray) -> np.ndarray:
    tensors = (weights[f"{layer.name}/{param}"] for param in _LAYER_TENSORS)
    kernel, bias, gamma, beta, mean, variance = tensors
    if any(layer.padding):
        images = np.pad(images, [layer.padding, layer.padding, (0, 0), (0, 0)])
    # With one input channel, the Winograd transforms cost more than the multiplications they save.
    if (layer.size, layer.stride) == (3, 1) and images.shape[-1] > 1:
        activations = _conv2d_winograd(images, kernel)
    else:
        activations = _conv2d(images, kernel, layer.stride)
    scale = gamma / np.sqrt(variance + _BATCH_NORM_EPSILON)
    # Repeat the per-channel parameters across the batch to vectorize over longer contiguous runs.
    channel_params = np.stack([-bias, scale, beta + (bias - mean) * scale])
    threshold, scale, shift = channel_params[:, None].repeat(images.shape[2], axis=1)
    np.maximum(activations, threshold, out=activations)
    activations *= scale
    activations += shift
    return activations


class Convnet:
    """A CNN of ``LAYERS`` followed by a dense layer mapping 128 features to ten digit classes."""

    @staticmethod
    def tensor_shapes() -> dict[str, tuple[int, ...]]:
        """Return each tensor's shape. Kernels are [height, width, in_channels, out_channels]."""
        shapes, in_channels = {}, 1
        for layer in LAYERS:
            shapes |= {
                f"{layer.name}/{param}": (layer.channels,) for param in _LAYER_TENSORS
            }
            shapes[f"{layer.name}/kernel"] = (
                layer.size,
                layer.size,
                in_channels,
                layer.channels,
            )
            in_channels = layer.channels
        return shapes | {
            _DENSE_KERNEL: (in_channels, NUM_CLASSES),
            _DENSE_BIAS: (NUM_CLASSES,),
        }

    @staticmethod
    def scores(weights: Weights, inputs: np.ndarray) -> np.ndarray:
        """Return one row of class logits for each scaled image."""
        images = inputs.reshape(-1, *IMAGE_SHAPE, 1).transpose(1, 2, 0, 3)
        for layer in LAYERS:
            images = _apply_layer(layer, weights, images)
        return images[0, 0] @ weights[_DENSE_KERNEL] + weights[_DENSE_BIAS]
