"""Tests for frozen networks using synthetic images and weights."""

import tracemalloc

import numpy as np
import pytest

from trainfeed.operators.networks import PatchLayer, PatchNetwork
from trainfeed.operators.pictures.outputs import STANDARDISED, SYMMETRIC, PooledFeatures


@pytest.mark.parametrize("kernels", [(4, 4, 2), (3, 1, 5), (1,)])
@pytest.mark.parametrize("size", [(224, 224), (70, 101)])
@pytest.mark.parametrize("direction", [1, -1])
def test_patch_layers_match_reference_convolution_across_sizes_and_flips(
    kernels, size, direction
):
    rng, layers = np.random.default_rng(0), []
    tensor = values = rng.random((3, *size), np.float32)[:, :, ::direction]
    for k in kernels:
        channels = len(values)
        rows = values.shape[1] // k
        columns = values.shape[2] // k
        weights = rng.normal(0, 1 / k, (5, channels, k, k))
        bias = rng.random(5)
        layers.append(
            PatchLayer(k, np.float32(weights.reshape(5, -1)), np.float32(bias))
        )
        patches = values[:, : rows * k, : columns * k].reshape(
            channels, rows, k, columns, k
        )
        values = np.maximum(
            0, np.einsum("ocij,cyixj->oyx", weights, patches) + bias[:, None, None]
        )
    actual = PatchNetwork(tuple(layers)).pooled(tensor)
    np.testing.assert_allclose(actual, values.mean(axis=(1, 2)), atol=1e-5)


@pytest.mark.parametrize("scaling", [SYMMETRIC, STANDARDISED])
def test_network_batch_is_scaled_exactly_without_extra_copies(scaling):
    class FirstRowNetwork:
        fingerprint, batch_size = "first lines", 32

        def pooled(self, tensor):
            return tensor[:, 0].ravel()

        def pooled_batch(self, tensors):
            return np.stack(list(map(self.pooled, tensors)))

    images = np.random.default_rng(0).integers(0, 256, (32, 3, 224, 224), np.uint8)
    tracemalloc.start()
    actual = PooledFeatures(scaling, FirstRowNetwork()).matrix(list(images))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(
        actual, [scaling(planes)[:, 0].ravel() for planes in images]
    )
    assert peak < 1.25 * 4 * images.size
