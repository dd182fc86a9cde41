"""Test batched affine warping against a reference implementation, using synthetic images."""

import tracemalloc

import numpy as np
import pytest

from tallyforge.functions.images import (
    AffineTransform,
    sample_transforms,
    resample,
    make_augmentation_range,
)


def make_random_images(count):
    return np.random.default_rng(0).integers(0, 256, (count, 784), np.uint8)


def apply_reference_warp(image, transform):
    r, c = np.indices((28, 28), type(transform.angle)).reshape(2, -1) - 13.5
    u = transform.row_zoom * r + transform.row_shift
    v = transform.col_zoom * c + transform.col_shift
    cos = np.cos(np.radians(transform.angle))
    sin = np.sin(np.radians(transform.angle))
    coords = np.clip([13.5 + u * cos - v * sin, 13.5 + u * sin + v * cos], 0, 27)
    corners = np.floor(coords).clip(0, 26)
    (top, left), (row_frac, col_frac) = corners.astype(int), coords - corners
    pixels = image.reshape(28, 28).astype(coords.dtype)
    upper, lower = (
        pixels[row, left] + (pixels[row, left + 1] - pixels[row, left]) * col_frac
        for row in (top, top + 1)
    )
    return upper + (lower - upper) * row_frac


@pytest.mark.parametrize("number_type", [np.float32, np.float64])
@pytest.mark.parametrize("count", [0, 1, 32, 33, 100])
def test_batched_resample_matches_per_image_reference_including_edges(
    count, number_type
):
    images = make_random_images(count)
    transforms = sample_transforms(
        np.arange(count), 1, 2, make_augmentation_range(180, 0.5, 0.5)
    ).astype(number_type)
    actual = resample(images, transforms)
    assert actual.shape == images.shape and actual.dtype == number_type
    for warped, image, transform in zip(actual, images, transforms):
        assert np.array_equal(
            warped, apply_reference_warp(image, AffineTransform(*transform))
        )


def test_resample_does_not_copy_output_buffer():
    images = make_random_images(2000)
    transforms = sample_transforms(np.arange(2000), 1, 2)
    tracemalloc.start()
    try:
        warped = resample(images, transforms)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.75 * warped.nbytes


def test_non_finite_transform_raises():
    with pytest.raises(ValueError, match="must be finite"):
        resample(
            make_random_images(2),
            np.array([AffineTransform(), AffineTransform(col_shift=np.nan)]),
        )
