"""Decoding, resizing, augmenting and scaling the images in a table.

Jobs that produce 224-pixel images return a ``Profile`` of each. To get the image data, pass
``Pixels`` or ``Tensor`` to ``map_pictures``, or use the ``tensors`` returned by ``preprocess``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.operators.pictures.codecs import JPEG, PNG, Codec
from trainfeed.operators.pictures.outputs import (
    UNSCALED,
    STANDARDISED,
    SYMMETRIC,
    ZERO_TO_ONE,
    ChannelStats,
    Output,
    Pixels,
    Profile,
    Size,
    Tensor,
)
from trainfeed.operators.pictures.stage import augmentation_seed, map_pictures
from trainfeed.operators.pictures.steps import (
    CenterCrop,
    RandomFlip,
    RandomResizedCrop,
    Resize,
    ResizeShortSide,
    Step,
)
from trainfeed.operators.sampling import TRAIN, VAL
from trainfeed.plans.preprocess import preprocess
from trainfeed.plans.recipes import (
    CHANNEL_FIRST,
    CHANNEL_LAST,
    SHORT_SIDE,
    SIDE,
    Recipe,
)
from trainfeed.queries import inputs
from trainfeed.runtime import repartition_if_small


def image_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each photo and return its size and 8-bit RGB pixels in HWC order.

    Rows with an invalid PNG are retained, with ``decoded`` set to false and null outputs.
    """
    photos_df = inputs.photos(spark, sf_dir).drop("label")
    return _decode_or_null(photos_df, "photo_id", PNG, [Size(), Pixels()])


def image_decode_jpeg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each camera photo's size and pixel means, or nulls for invalid or truncated JPEGs."""
    photos_df = inputs.table(spark, sf_dir, "camera_photos").select(
        "shot_id", "content"
    )
    return _decode_or_null(
        photos_df, "shot_id", JPEG, [Size(), Profile("mean", with_middle=True)]
    )


def image_resize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resize each image to the 224x224 network input size (bicubic), ignoring aspect ratio."""
    return _transform_images(spark, sf_dir, [Resize(SIDE, SIDE)], [Profile("rms")])


def image_resize_short_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resize each image's shorter side to 256 pixels (bilinear), preserving aspect ratio."""
    return _transform_images(
        spark, sf_dir, [ResizeShortSide(SHORT_SIDE)], [Size(), Profile("rms")]
    )


def image_center_crop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Centre-crop each image to a square of at most 224x224 pixels."""
    cropped_df = _transform_images(
        spark, sf_dir, [CenterCrop(SIDE)], [Size(), Pixels()]
    )
    side = F.col("height").alias("side")
    return cropped_df.select("photo_id", side, "box_top", "box_left", "pixels")


def image_random_resized_crop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Augment each image with a random crop of 8% to 100% of its area, resized to 224x224.

    The crop box is included in the output and is deterministic across runs.
    """
    return _transform_images(spark, sf_dir, [RandomResizedCrop(SIDE)], [Profile("rms")])


def image_random_flip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Augment the images by flipping about half of them horizontally, deterministically."""
    augmented_df = _transform_images(spark, sf_dir, [RandomFlip()], [Size(), Pixels()])
    return augmented_df.select("photo_id", "height", "width", "flipped", "pixels")


def image_to_chw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each image to a flattened channel-first tensor in [0, 1], without resizing."""
    return _transform_images(
        spark, sf_dir, [], [Size(), Tensor(ZERO_TO_ONE, channels_first=True)]
    )


def image_to_hwc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each image to a flattened channel-last tensor in [0, 255], without resizing."""
    return _transform_images(
        spark, sf_dir, [], [Size(), Tensor(UNSCALED, channels_first=False)]
    )


def normalize_channels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each image to a channel-first tensor, standardised per channel.

    Uses the means and standard deviations that the frozen backbone expects, not the table's own.
    """
    return _transform_images(
        spark, sf_dir, [], [Size(), Tensor(STANDARDISED, channels_first=True)]
    )


def scale_symmetric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each image to an HWC tensor in [-1, 1], as the channel-last backbone expects."""
    return _transform_images(
        spark, sf_dir, [], [Size(), Tensor(SYMMETRIC, channels_first=False)]
    )


def preprocess_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly crop, flip and standardise each valid photo into a channel-first training tensor.

    Each row has the photo's label index, augmentation parameters and tensor profile. This job and
    the other ``preprocess_*`` jobs quarantine photos with a missing label or an invalid file.
    """
    return _compute_tensor_profiles(spark, sf_dir, CHANNEL_FIRST, TRAIN)


def preprocess_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Centre-crop and standardise each valid photo into a channel-first validation tensor."""
    return _compute_tensor_profiles(spark, sf_dir, CHANNEL_FIRST, VAL)


def preprocess_hwc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resize each valid photo and convert it to a channel-last tensor scaled to [-1, 1]."""
    return _compute_tensor_profiles(spark, sf_dir, CHANNEL_LAST, VAL)


def preprocess_jpeg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each valid camera photo to a channel-last tensor and return its mean values."""
    photos_df = inputs.table(spark, sf_dir, "camera_photos")
    return preprocess(
        photos_df, "shot_id", CHANNEL_LAST, codec=JPEG, statistic="mean"
    ).profiles


def normalized_channel_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute standardised pixel statistics per label and channel, to check the fixed mean and std.

    Each image is pre-aggregated to exact integer totals, so only those are shuffled.
    """
    labelled_df = repartition_if_small(
        inputs.photos(spark, sf_dir).drop("photo_id").dropna(subset="label")
    )
    image_stats = F.arrays_zip("sums", "square_sums", "lows", "highs")
    channel_stats_df = (
        map_pictures(labelled_df, [], [Size(), ChannelStats()])
        .select(
            "label", "height", "width", F.posexplode(image_stats).alias("channel", "of")
        )
        .groupBy("label", "channel")
        .agg(
            F.count("*").alias("n_photos"),
            F.sum(F.col("height").cast("long") * F.col("width")).alias("n_pixels"),
            F.sum(F.col("of.sums").cast("decimal(28)")).cast("double").alias("total"),
            F.sum(F.col("of.square_sums").cast("decimal(28)"))
            .cast("double")
            .alias("squares"),
            F.min("of.lows").alias("low"),
            F.max("of.highs").alias("high"),
        )
    )
    mean = F.lit(list(STANDARDISED.mean))[F.col("channel")]
    std = F.lit(list(STANDARDISED.std))[F.col("channel")]

    def standardise(pixel_value: Column) -> Column:
        return (pixel_value / STANDARDISED.unit - mean) / std

    pixel_mean = F.col("total") / F.col("n_pixels")
    variance = F.greatest(
        F.col("squares") / F.col("n_pixels") - pixel_mean**2, F.lit(0.0)
    )
    return channel_stats_df.select(
        "label",
        "channel",
        "n_photos",
        "n_pixels",
        standardise(pixel_mean).alias("mean_value"),
        (F.sqrt(variance) / STANDARDISED.unit / std).alias("std_value"),
        standardise(F.col("low")).alias("min_value"),
        standardise(F.col("high")).alias("max_value"),
    )


def _transform_images(
    spark: SparkSession,
    sf_dir: str,
    transforms: Sequence[Step],
    outputs: Sequence[Output],
) -> DataFrame:
    photos_df = repartition_if_small(inputs.photos(spark, sf_dir).drop("label"))
    return map_pictures(
        photos_df, transforms, outputs, seed=augmentation_seed("photo_id")
    )


def _decode_or_null(
    df: DataFrame, key: str, codec: Codec, outputs: list[Output]
) -> DataFrame:
    decoded_df = map_pictures(
        repartition_if_small(df), [], outputs, codec=codec, on_error="keep"
    )
    output_columns = [name for output in outputs for name in output.columns]
    return decoded_df.select(
        key, F.col("reason").isNull().alias("decoded"), *output_columns
    )


def _compute_tensor_profiles(
    spark: SparkSession, sf_dir: str, recipe: Recipe, split: str
) -> DataFrame:
    photos_df = inputs.photos(spark, sf_dir)
    return preprocess(photos_df, "photo_id", recipe, split, statistic="rms").profiles
