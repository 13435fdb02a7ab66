import tracemalloc
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import pictures
from trainfeed.kernels.resample import (
    LazyResize,
    cubic,
    materialise,
    resample,
    triangle,
)
from trainfeed.operators.pictures.outputs import (
    UNSCALED,
    STANDARDISED,
    SYMMETRIC,
    Profile,
)
from trainfeed.operators.pictures.stage import apply_steps
from trainfeed.operators.pictures.steps import (
    CenterCrop,
    RandomFlip,
    RandomResizedCrop,
    Resize,
    ResizeShortSide,
)

SIZES = st.tuples(st.integers(1, 130), st.integers(1, 130))


def make_noise_image(height, width):
    rng = np.random.default_rng(height * width)
    return rng.integers(256, size=(height, width, 3), dtype=np.uint8)


def after(image, *steps, seed=0):
    return apply_steps(image, steps, seed)[0].transpose(1, 2, 0)


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@settings(max_examples=60, deadline=None, database=None)
@given(
    SIZES,
    SIZES,
    st.sampled_from(
        [(cubic, pictures.cubic_kernel), (triangle, pictures.triangle_kernel)]
    ),
)
def test_resample_rounds_to_nearest_integer(source_size, target_size, kernels):
    image = make_noise_image(*source_size)
    actual = resample(image.transpose(2, 0, 1), target_size, kernels[0]).transpose(
        1, 2, 0
    )
    np.testing.assert_array_equal(actual, np.rint(actual))
    assert (
        np.abs(
            actual - pictures.resize_unrounded(image, *target_size, kernels[1])
        ).max()
        < 0.5002
    )


def test_resize_preserves_solid_colour_and_is_noop_at_same_size():
    solid_image = np.full((7, 500, 3), (0, 77, 255), np.uint8)
    assert (after(solid_image, Resize(224, 224)) == (0, 77, 255)).all()
    np.testing.assert_array_equal(
        after(make_noise_image(224, 224), Resize(224, 224)), make_noise_image(224, 224)
    )
    np.testing.assert_array_equal(
        after(make_noise_image(300, 256), ResizeShortSide(256)),
        make_noise_image(300, 256),
    )


def test_fused_resize_and_crop_matches_separate_steps():
    image = make_noise_image(300, 400)
    planes, box = apply_steps(image, [ResizeShortSide(256), CenterCrop(224)], None)
    assert box == {"box_top": 16, "box_left": 58}
    fused = after(image, ResizeShortSide(256, crop=224))
    assert np.mean(fused != planes.transpose(1, 2, 0)) < 1e-4


def test_rejects_crop_larger_than_resized_side():
    with pytest.raises(ValueError, match="does not fit"):
        ResizeShortSide(100, crop=101)


def test_center_crop_is_idempotent_and_double_flip_is_identity():
    image = make_noise_image(9, 14)
    np.testing.assert_array_equal(
        after(image, CenterCrop(6), CenterCrop(6)), image[2:8, 4:10]
    )
    np.testing.assert_array_equal(after(image, RandomFlip(1), RandomFlip(1)), image)


def test_random_crop_boxes_cover_allowed_areas_aspect_ratios_and_positions():
    rng = Random(3)
    boxes = np.array(
        [RandomResizedCrop(224).draw_box(300, 400, rng) for _ in range(4000)]
    )
    top, left, height, width = boxes.T
    area_fraction = height * width / 120_000
    aspect_ratio = width / height
    assert (
        0.075 < area_fraction.min() < 0.09
        and 0.35 < area_fraction.mean() < 0.55
        and area_fraction.max() > 0.95
    )
    assert 0.74 < aspect_ratio.min() < 0.76 and 1.32 < aspect_ratio.max() < 1.35
    assert (top.min(), left.min(), (top + height).max(), (left + width).max()) == (
        0,
        0,
        300,
        400,
    )
    assert np.mean(left + width / 2) == pytest.approx(200, abs=4)


def test_extreme_aspect_ratio_falls_back_to_largest_center_crop():
    assert RandomResizedCrop(224).draw_box(6, 700, Random(0)) == (0, 346, 6, 8)
    assert RandomResizedCrop(224).draw_box(700, 6, Random(0)) == (346, 0, 8, 6)


@pytest.mark.parametrize("kind", [np.uint8, np.float32])
def test_black_and_white_scale_to_known_values(kind):
    planes = np.array([[[0, 255]]] * 3, kind)
    expected = [[-2.117904, 2.248908], [-2.035714, 2.428571], [-1.804444, 2.64]]
    np.testing.assert_allclose(STANDARDISED(planes)[:, 0], expected, atol=1e-6)
    assert SYMMETRIC(planes)[:, 0].tolist() == [[-1, 1]] * 3


def test_unscaled_converts_to_float32_without_float64_copy():
    planes = make_noise_image(200, 300).transpose(2, 0, 1)
    values, peak = measure_peak_memory(UNSCALED, planes)
    np.testing.assert_array_equal(values, np.float32(planes), strict=True)
    assert values.flags.c_contiguous and peak < 1.1 * values.nbytes
    assert not np.shares_memory(UNSCALED(values), values)


def summary(profile, picture):
    columns = profile.gather([profile.measure(picture)])
    return {
        name: column[0].as_py()
        for name, column in zip(profile.columns, columns, strict=True)
    }


def test_profile_resizes_scales_and_aggregates_crop_in_one_buffer():
    crop, _ = ResizeShortSide(256, crop=224).defer(
        make_noise_image(9, 12).transpose(2, 0, 1), None
    )
    profile = Profile("rms", STANDARDISED)
    planes = materialise(crop)
    actual, peak = measure_peak_memory(summary, profile, crop)
    assert profile.takes_resampling and peak < 1.2 * planes.nbytes
    assert actual == summary(profile, planes)


@pytest.mark.parametrize("size", [(2, 2), (7, 10), (8, 9), (224, 224), (301, 400)])
@pytest.mark.parametrize("statistic", ["rms", "mean"])
@pytest.mark.parametrize("with_middle", [False, True])
@pytest.mark.parametrize("mirrored", [False, True])
def test_profile_matches_reference_and_does_not_mutate_input(
    size, statistic, with_middle, mirrored
):
    picture = LazyResize(
        make_noise_image(20, 30).transpose(2, 0, 1), size, cubic, mirrored=mirrored
    )
    profile = Profile(statistic, STANDARDISED, with_middle)
    planes = materialise(picture)
    values = pictures.standardise(np.float64(planes).transpose(1, 2, 0))
    actual = summary(profile, planes)
    assert actual == pytest.approx(
        pictures.compute_image_stats(values, statistic, with_middle), abs=1e-6
    )
    assert actual == summary(profile, picture)
    np.testing.assert_array_equal(planes, materialise(picture))


@pytest.mark.filterwarnings("error")
def test_single_pixel_profile_returns_nan_for_empty_halves():
    actual = summary(Profile("rms"), np.uint8([0, 77, 255]).reshape(3, 1, 1))
    np.testing.assert_array_equal(list(actual.values()), [0, 77, 255, np.nan, np.nan])


def test_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="median"):
        Profile("median")


def test_upscaling_thin_image_keeps_peak_memory_near_output_size():
    strip = np.random.default_rng(0).integers(256, size=(1, 100, 3), dtype=np.uint8)
    tracemalloc.start()
    planes, _ = apply_steps(strip, [ResizeShortSide(256)], None)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert planes.shape == (3, 256, 25_600) and peak < 1.3 * planes.size
    (expected,) = pictures.resize(strip, 1, 25_600, pictures.triangle_kernel)
    assert np.abs(planes[:, 7].T - expected).max() <= 1
