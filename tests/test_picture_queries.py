"""Compare the image queries with reference decoding and float64 resampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import pictures
from tests.support.compare import assert_same_rows, collect_records
from trainfeed.operators.pictures.stage import augmentation_seed, map_pictures
from trainfeed.operators.pictures.steps import RandomFlip, RandomResizedCrop
from trainfeed.plans.preprocess import validate
from trainfeed.queries import pictures as queries
from trainfeed.queries.datasets import validate_photos

# A pixel value exactly halfway between two integers may round up or down.
RESAMPLE_TOLERANCE = 5e-4


def get_image_size(image):
    return {"height": image.shape[0], "width": image.shape[1]}


def expected_center_crop(image, _):
    side = min(224, *image.shape[:2])
    top, left = (int(np.rint((length - side) / 2)) for length in image.shape[:2])
    pixels = image[top : top + side, left : left + side].tobytes()
    return {"side": side, "box_top": top, "box_left": left, "pixels": pixels}


def expected_random_flip(image, row):
    pixels = image[:, :: -1 if row["flipped"] else 1].tobytes()
    return get_image_size(image) | {"flipped": row["flipped"], "pixels": pixels}


def expected_random_crop(image, row):
    box = {name: value for name, value in row.items() if name.startswith("box_")}
    return box | pictures.compute_image_stats(
        pictures.crop_and_resize(image, *pictures.get_crop_box(row)), "rms"
    )


def expected_exact_resize(image, _):
    return pictures.compute_image_stats(
        pictures.resize(image, 224, 224, pictures.cubic_kernel), "rms"
    )


def expected_short_side_resize(image, _):
    resized = pictures.resize_short_side(image)
    return get_image_size(resized) | pictures.compute_image_stats(resized, "rms")


@pytest.fixture
def odd_photos(spark, tmp_path):
    """Write a photos table with null keys, duplicate keys and corrupt files.

    Return its directory and a (key, label, image) tuple for each valid file.
    """
    pixel = np.uint8([[[0, 77, 255]]])
    strip = np.arange(54, dtype=np.uint8).reshape(2, 9, 3)
    valid_photos = [
        (None, "b", pixel),
        (1, "a", strip),
        (1, "a", strip),
        (1, "b", pixel),
        (2, None, pixel),
    ]
    rows = [
        (key, pictures.encode_png(rgb, filters=(4, 3)), label)
        for key, label, rgb in valid_photos
    ]
    # The corrupt files are synthetic.
    rows += [
        (3, content, "a") for content in (None, b"", b"not found", rows[0][1][:-5])
    ]
    photos_df = spark.createDataFrame(
        rows, "photo_id bigint, content binary, label string"
    )
    photos_df.write.parquet(str(tmp_path / "photos.parquet"))
    return str(tmp_path), valid_photos


def test_resizes_all_valid_images_regardless_of_key_or_label(spark, odd_photos):
    data_dir, valid_photos = odd_photos
    expected = [
        {"photo_id": key} | expected_short_side_resize(image, None)
        for key, _, image in valid_photos
    ]
    assert_same_rows(
        collect_records(queries.image_resize_short_side(spark, data_dir)),
        expected,
        RESAMPLE_TOLERANCE,
    )


def test_preprocesses_all_valid_labelled_images_regardless_of_key(spark, odd_photos):
    data_dir, valid_photos = odd_photos
    expected = [
        {"photo_id": key, "label_index": "ab".index(label)}
        | pictures.compute_image_stats(pictures.to_eval_tensor(image), "rms")
        for key, label, image in valid_photos
        if label is not None
    ]
    assert_same_rows(
        collect_records(queries.preprocess_eval(spark, data_dir)),
        expected,
        2 * RESAMPLE_TOLERANCE,
    )


def test_augmentation_depends_on_key_seed_and_epoch_but_not_partitioning(spark):
    content = pictures.encode_png(np.zeros((40, 50, 3), int))
    images_df = spark.range(400).withColumn("content", F.lit(content))

    def collect_augmentations(df, **options):
        steps = [RandomResizedCrop(4), RandomFlip()]
        seed = augmentation_seed("id", **options)
        return sorted(map(tuple, map_pictures(df, steps, [], seed=seed).collect()))

    baseline = collect_augmentations(images_df)
    assert collect_augmentations(images_df.repartition(7)) == baseline
    assert 150 <= sum(row[-1] for row in baseline) <= 250
    assert len({row[1:] for row in baseline}) > 380
    for other in (
        collect_augmentations(images_df, lap=1),
        collect_augmentations(images_df, seed=1),
    ):
        assert len(set(baseline) & set(other)) < 5
