"""Compare tiled Winograd convolution with direct convolution on synthetic data."""

import numpy as np
import pytest

from tallyforge.models import convnet


@pytest.mark.parametrize("side", [1, 8, 10, 24])
@pytest.mark.parametrize("count", [0, 1, 3])
def test_winograd_matches_direct_convolution(side, count):
    rng = np.random.default_rng(0)
    images = rng.normal(size=(side + 2, side + 2, count, 5))
    kernel = rng.normal(size=(3, 3, 5, 7))
    expected = sum(
        images[r : r + side, c : c + side] @ kernel[r, c] for r, c in np.ndindex(3, 3)
    )
    actual = convnet._conv2d_winograd(images, kernel)
    assert actual.shape == expected.shape and np.allclose(
        actual, expected, rtol=0, atol=1e-12
    )
