"""Tests for feature extraction from resized images, using synthetic images and weights."""

import tracemalloc
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.pictures import encode_png
from tests.support.sized import write_photos
from trainfeed.operators.networks import PatchLayer, PatchNetwork
from trainfeed.operators.pictures.outputs import STANDARDISED, PooledFeatures, Size
from trainfeed.operators.pictures.stage import apply_steps, map_pictures
from trainfeed.operators.pictures.steps import (
    CenterCrop,
    RandomFlip,
    RandomResizedCrop,
    Resize,
    ResizeShortSide,
    Step,
)
from trainfeed.plans import classifier
from trainfeed.plans.recipes import CHANNEL_FIRST, CHANNEL_LAST
from trainfeed.queries import classifiers, inputs

SIZES = [(1, 1), (31, 35), (3, 400), (400, 3), (90, 120), (500, 700)]


@dataclass(frozen=True)
class Invert(Step):
    """A user-defined step that inverts pixel values."""

    def __call__(self, planes, rng):
        return 255 - planes, ()


def make_network(kernel_sizes):
    rng = np.random.default_rng(0)
    channels = 3
    layers = []
    for k in kernel_sizes:
        weights = rng.normal(0, 1 / k / channels**0.5, (channels + 2, channels * k * k))
        channels += 2
        layers.append(
            PatchLayer(k, np.float32(weights), np.float32(rng.normal(0, 0.3, channels)))
        )
    return PatchNetwork(tuple(layers))


def make_images(spark, sizes):
    images = [
        np.random.default_rng(0).integers(0, 256, (*size, 3), np.uint8)
        for size in sizes
    ]
    rows = list(enumerate(map(encode_png, images)))
    return images, spark.createDataFrame(rows, "id bigint, content binary").coalesce(1)


@pytest.mark.parametrize(
    ("kernels", "steps", "others"),
    [
        ((4, 4, 2), CHANNEL_FIRST.train_steps, []),
        ((4, 4, 2), CHANNEL_FIRST.train_steps, [Size()]),
        ((4, 4, 2), CHANNEL_FIRST.eval_steps, []),
        ((4, 4, 2), CHANNEL_LAST.eval_steps, []),
        ((3, 5), (Resize(70, 101), RandomFlip(), RandomFlip()), []),
        ((3, 1, 5), (ResizeShortSide(90, crop=77), RandomFlip()), []),
        ((9, 8), (RandomFlip(), Resize(20, 20), RandomResizedCrop(150)), []),
        ((2, 2), (RandomResizedCrop(30), RandomFlip(), Invert(), CenterCrop(21)), []),
        ((8,), CHANNEL_FIRST.train_steps, []),
    ],
)
def test_features_match_those_of_materialised_image(spark, kernels, steps, others):
    (images, images_df), network = make_images(spark, SIZES), make_network(kernels)
    outputs = [PooledFeatures(STANDARDISED, network), *others]
    rows = map_pictures(
        images_df, steps, outputs, seed=100 * F.col("id"), n_laps=9
    ).collect()
    assert len(rows) == 9 * len(images)
    for row in rows:
        planes, _ = apply_steps(images[row.id], steps, 100 * row.id, row.lap)
        np.testing.assert_allclose(
            row.features, network.pooled(STANDARDISED(planes)), atol=1e-4
        )


def test_augmented_image_is_never_fully_materialised(spark):
    @dataclass(frozen=True)
    class StartTracing(Step):
        def __call__(self, planes, rng):
            tracemalloc.start()
            return planes, ()

    class PeakMemoryProbe(PooledFeatures):
        def matrix(self, batch):
            features = super().matrix(batch)
            _, peak = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            return np.full_like(features, peak)

    side, (_, images_df) = 896, make_images(spark, [(31, 35)])
    steps = StartTracing(), RandomResizedCrop(side), RandomFlip(1.0)
    outputs = [PeakMemoryProbe(STANDARDISED, make_network((4, 4, 2)))]
    (row,) = map_pictures(images_df, steps, outputs, seed=F.col("id")).collect()
    assert 0 < row.features[0] < 4 * 3 * side * side


def test_lr_search_matches_reference_without_gathering_full_feature_maps(
    spark, tmp_path, monkeypatch
):
    class FailOnCallLayer(PatchLayer):
        def __call__(self, planes):
            raise AssertionError(
                "the first layer's output was gathered from whole planes"
            )

    @dataclass(frozen=True)
    class FullTensorNetwork:
        network: PatchNetwork

        def pooled(self, tensor):
            return self.network.pooled(tensor)

    def collect_trial_losses(network):
        monkeypatch.setattr(inputs, "network", lambda *_: network)
        trials_df = classifiers.tune_classifier_chw(spark, str(tmp_path))
        return [trial.loss for trial in trials_df.orderBy("trial_id").collect()]

    write_photos(tmp_path, 200)
    base_network = make_network((4, 4, 2))
    first, second, third = base_network.layers
    monkeypatch.setattr(classifier, "feature_width", lambda *_: len(third.bias))
    actual = collect_trial_losses(
        PatchNetwork((first, FailOnCallLayer(**vars(second)), third))
    )
    np.testing.assert_allclose(
        actual, collect_trial_losses(FullTensorNetwork(base_network)), rtol=1e-6
    )
