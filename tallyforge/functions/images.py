"""Validation, scaling, reshaping and warping of greyscale images stored as flat row-major arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    lit,
    raise_error,
    sequence,
    transform,
    when,
)

from tallyforge.functions.draws import splitmix64
from tallyforge.functions.lookup import evaluate_once
from tallyforge.functions.matrices import to_list_array, to_matrix

IMAGE_SHAPE = (28, 28)
NUM_PIXELS = IMAGE_SHAPE[0] * IMAGE_SHAPE[1]
MAX_PIXEL_VALUE = 255

_WARP_BATCH_PIXELS = 32 * NUM_PIXELS


class AffineTransform(NamedTuple):
    """Mapping from output to input coordinates: zoom, shift, then rotate about the centre.

    The angle is in degrees and shifts are in pixels. A zoom below 1 enlarges the image.
    """

    angle: float = 0.0
    row_zoom: float = 1.0
    col_zoom: float = 1.0
    row_shift: float = 0.0
    col_shift: float = 0.0


def make_augmentation_range(
    rotation: float = 10.0,
    zoom: float = 0.1,
    shift: float = 0.1,
    width_shift: float | None = None,
    height_shift: float | None = None,
) -> AffineTransform:
    """Build symmetric augmentation bounds for rotation (in degrees), zoom and shift.

    Shifts are given as fractions of the image size. ``shift`` is the default for both axes.
    """
    fractions = (
        shift if fraction is None else fraction
        for fraction in (height_shift, width_shift)
    )
    pixel_shifts = (
        round(fraction * size, 12) for fraction, size in zip(fractions, IMAGE_SHAPE)
    )
    return AffineTransform(rotation, zoom, zoom, *pixel_shifts)


DEFAULT_AUGMENTATION_RANGE = make_augmentation_range()


def image_validation_error(pixels: Column, num_pixels: int = NUM_PIXELS) -> Column:
    """Return the first validation error for a pixel array, or null if it is valid."""
    # Searching for a value above the maximum never matches, and returns null if an element is null.
    above_max = array_max(pixels).cast("bigint") + 1
    return (
        when(pixels.isNull(), "no_pixels")
        .when(F.size(pixels) != num_pixels, "wrong_length")
        .when(is_valid_image(pixels, num_pixels), None)
        .when(array_contains(pixels, above_max).isNull(), "null_pixel")
        .otherwise("out_of_range")
    )


def is_valid_image(pixels: Column, num_pixels: int = NUM_PIXELS) -> Column:
    """Check that there are exactly ``num_pixels`` pixels, all non-null and in [0, 255]."""
    # With no match, array_contains returns null if an element is null. Unlike a higher-order
    # function, it supports codegen.
    no_nulls = array_contains(pixels, -1).eqNullSafe(False)
    in_range = (array_min(pixels) >= 0) & (array_max(pixels) <= MAX_PIXEL_VALUE)
    return no_nulls & (F.size(pixels) == num_pixels) & in_range


def count_invalid_pixels(pixels: Column) -> Column:
    """Count the pixels that are null or outside [0, 255]."""
    invalid = F.filter(
        pixels, lambda pixel: ~pixel.between(0, MAX_PIXEL_VALUE).eqNullSafe(True)
    )
    return when(is_valid_image(pixels), 0).otherwise(array_size(invalid))


def scale_pixels(pixels: Column) -> Column:
    """Scale pixels from [0, 255] to doubles in [0, 1]."""
    return transform(pixels, lambda pixel: pixel / MAX_PIXEL_VALUE)


def reshape_image(pixels: Column, shape: tuple[int, int] = IMAGE_SHAPE) -> Column:
    """Reshape a flat array to single-channel ``[row][column][channel]``; fail on a wrong length."""
    height, width = shape

    def reshape(flat: Column) -> Column:
        rows = transform(
            sequence(lit(0), lit(height - 1)),
            lambda row: transform(
                F.slice(flat, row * width + 1, width), lambda p: array(p)
            ),
        )
        length_error = raise_error(f"an image must have {height * width} pixels")
        return when(F.size(flat) == height * width, rows).when(
            flat.isNotNull(), length_error
        )

    return evaluate_once(pixels, reshape)


def resample(
    images: np.ndarray, warps: np.ndarray, shape: tuple[int, int] = IMAGE_SHAPE
) -> np.ndarray:
    """Warp each flat image by its row of ``warps``, with bilinear interpolation and edge padding."""
    height, width = shape
    mid_row = (height - 1) / 2
    mid_col = (width - 1) / 2
    rows = np.arange(height, dtype=warps.dtype) - mid_row
    cols = np.arange(width, dtype=warps.dtype) - mid_col
    warp = AffineTransform(*warps.T[:, :, None])
    cos = np.cos(np.radians(warp.angle))
    sin = np.sin(np.radians(warp.angle))
    u = warp.row_zoom * rows + warp.row_shift
    v = warp.col_zoom * cols + warp.col_shift
    # Each source coordinate is the sum of an output-row term and an output-column term. Padding
    # them with ones lets a matmul do the addition, as precisely as broadcasting and much faster.
    row_terms = np.ones((2, len(images), 2, height), warps.dtype)
    col_terms = np.ones((2, len(images), 2, width), warps.dtype)
    row_terms[0, :, 0], col_terms[0, :, 1] = mid_row + u * cos, -v * sin
    row_terms[1, :, 0], col_terms[1, :, 1] = mid_col + u * sin, v * cos
    if not (np.isfinite(row_terms).all() and np.isfinite(col_terms).all()):
        raise ValueError("every warp must be finite")
    return _interpolate(images, row_terms.mT, col_terms)


def _interpolate(
    images: np.ndarray, row_terms: np.ndarray, col_terms: np.ndarray
) -> np.ndarray:
    """Bilinearly sample the images at the coordinates ``row_terms @ col_terms``.

    Coordinates are indexed by [axis, image, output row, output column]. Images are processed in
    small batches that reuse the same buffers, keeping them in the CPU cache.
    """
    height = row_terms.shape[2]
    width = col_terms.shape[3]
    dtype = row_terms.dtype.type
    batch_size = max(1, min(len(images), _WARP_BATCH_PIXELS // (height * width)))
    batch_shape = (batch_size, height * width)
    warped = np.empty(images.shape, dtype)
    top_left_idx = np.empty(batch_shape, np.intp)
    buffers = np.empty((8, *batch_shape), dtype)
    y, x, top, left, scratch, batch_pixels, max_top, offsets = buffers
    coords, floor_coords = buffers[:4].reshape(2, 2, batch_size, height, width)
    max_top[:], offsets[:] = (
        height - 2,
        np.arange(batch_size, dtype=dtype)[:, None] * batch_shape[1],
    )
    neighbours = [batch_pixels.ravel()[step:] for step in (0, 1, width, width + 1)]
    zero, last_row, last_col = map(dtype, (0, height - 1, width - 1))
    for start in range(0, len(images), batch_size):
        # The last batch overlaps the previous one so that all batches are the same size.
        batch = slice(min(start, len(images) - batch_size), start + batch_size)
        np.matmul(row_terms[:, batch], col_terms[:, batch], out=coords)
        y.clip(zero, last_row, out=y)
        x.clip(zero, last_col, out=x)
        np.floor(coords, out=floor_coords)
        np.minimum(top, max_top, out=top)
        coords -= floor_coords
        top *= width
        top += left
        top += offsets
        top_left_idx[:], batch_pixels[:] = top, images[batch]
        a, b, c, d = top, left, scratch, warped[batch]
        # Only neighbours past the last column wrap around, and they have zero weight.
        for pixels, out in zip(neighbours, (a, b, c, d)):
            pixels.take(top_left_idx, out=out, mode="wrap")
        _lerp_in_place(_lerp_in_place(a, b, x), _lerp_in_place(c, d, x), y)
    return warped


def _lerp_in_place(
    start: np.ndarray, end: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Compute ``start + (end - start) * weight`` in place, overwriting ``end``."""
    end -= start
    end *= weight
    end += start
    return end


def warp_pixels(
    pixels: Column, warp: Column, shape: tuple[int, int] = IMAGE_SHAPE
) -> Column:
    """Warp a valid image, scale it to [0, 1] and round to six decimal places.

    ``warp`` is an array of the five ``AffineTransform`` values.
    """

    @arrow_udf("array<double>")
    def warp_batch(images: pa.Array, warps: pa.Array) -> pa.Array:
        flat = to_matrix(images, shape[0] * shape[1])
        result = resample(flat, to_matrix(warps, len(AffineTransform._fields)), shape)
        result /= MAX_PIXEL_VALUE
        return to_list_array(result.round(6, out=result))

    return warp_batch(pixels, warp.cast("array<double>"))


def sample_transforms(
    keys: np.ndarray,
    epochs: np.ndarray | int,
    seed: int,
    augmentation_range: AffineTransform = DEFAULT_AUGMENTATION_RANGE,
) -> np.ndarray:
    """Sample one transform per key, uniformly within ``augmentation_range``.

    The sampling is deterministic for a given key, epoch and seed.
    """
    state = np.arange(len(AffineTransform._fields), dtype=np.uint64)
    for component in (seed, epochs, keys):
        state = splitmix64(state) ^ np.asarray(component, np.int64).reshape(-1, 1).view(
            np.uint64
        )
    signed_uniform = (splitmix64(state) >> 11) / 2.0**52 - 1
    return np.array(AffineTransform()) + signed_uniform * np.array(augmentation_range)


def random_transform(
    key: Column,
    epoch: Column,
    seed: int,
    augmentation_range: AffineTransform = DEFAULT_AUGMENTATION_RANGE,
) -> Column:
    """Return the transform sampled in training for an integer key and epoch, as an array."""

    @arrow_udf("array<double>")
    def sample_batch(keys: pa.Array, epochs: pa.Array) -> pa.Array:
        return to_list_array(
            sample_transforms(
                keys.to_numpy(), epochs.to_numpy(), seed, augmentation_range
            )
        )

    return sample_batch(key, epoch)
