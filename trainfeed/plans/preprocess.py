"""Convert labelled images to tensors or stored network features, quarantining invalid photos.

Each job writes its stored output and its quarantine in a single pass over the files.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainfeed.functions.draws import DEFAULT_SEED
from trainfeed.operators.labels import LabelDictionary, label_error_reason
from trainfeed.operators.networks import Network
from trainfeed.operators.pictures.codecs import PNG, Codec, validate_photos
from trainfeed.operators.pictures.outputs import PooledFeatures, Profile
from trainfeed.operators.pictures.stage import augmentation_seed, map_pictures
from trainfeed.operators.sampling import TRAIN, VAL
from trainfeed.plans.datasets import QUARANTINE
from trainfeed.plans.recipes import LABEL_FIELD, Recipe
from trainfeed.runtime import get_scan_split_settings, repartition_if_small
from trainfeed.settings import default_settings
from trainfeed.sources import folders
from trainfeed.sources.cache import CachedDataset, cache_splits
from trainfeed.sources.tables import select_labelled

USABLE = "usable"


class ValidationResult(NamedTuple):
    """Two stored datasets that together hold each photo once, with its bytes and ``reason``."""

    usable: CachedDataset
    quarantine: CachedDataset


class PreprocessResult(NamedTuple):
    """Tensors and optional stored profiles of valid photos, the labels, and the quarantine.

    Tensors are much larger than the encoded files, so they are computed lazily rather than stored.
    """

    tensors: DataFrame
    profiles: DataFrame | None
    labels: DataFrame
    quarantine: DataFrame


class StoredFeatures(NamedTuple):
    """A feature table stored under ``path``, its label dictionary and the quarantined photos."""

    path: str
    features: DataFrame
    labels: DataFrame
    quarantine: DataFrame


def validate(
    df: DataFrame, key: str, codec: Codec = PNG, output_dir: str | None = None
) -> ValidationResult:
    """Split photos into usable and quarantined sets in one pass, without failing on bad files."""
    validated_df = validate_photos(
        repartition_if_small(select_labelled(df, key)), codec
    )
    split_col = F.when(F.col("reason").isNull(), USABLE).otherwise(QUARANTINE)
    datasets = cache_splits(
        validated_df.withColumn("split", split_col), [USABLE, QUARANTINE], output_dir
    )
    return ValidationResult(**datasets)


def preprocess(
    df: DataFrame,
    key: str,
    recipe: Recipe,
    split: str = VAL,
    *,
    codec: Codec = PNG,
    epoch: int = 0,
    seed: int = DEFAULT_SEED,
    statistic: str | None = None,
    output_dir: str | None = None,
) -> PreprocessResult:
    """Apply the recipe and return each valid photo's key, ``label_index`` and ``features``.

    Only validation runs eagerly; each tensor is computed once, when it is read. If ``statistic``
    is set, the first pass also computes the tensors to store their ``Profile``. A different
    ``epoch`` or ``seed`` produces different augmentations.
    """
    label_dict, photos_df = _encode_labels(df, key)
    steps = recipe.steps(split)
    options = {"codec": codec, "seed": augmentation_seed(key, epoch, seed)}
    if statistic is None:
        content_if_invalid = F.when(F.col("reason").isNotNull(), F.col("content"))
        validated_df = validate_photos(photos_df.drop("reason"), codec).withColumn(
            "content", content_if_invalid
        )
    else:
        profile = Profile(statistic, recipe.scaling)
        validated_df = map_pictures(
            photos_df, steps, [profile], on_error="keep", **options
        )
    _, usable_df, *rest = _write_results(
        validated_df, key, label_dict, output_dir, {"recipe": recipe.name}
    )

    labelled_df = photos_df.filter("reason is null").drop("label", "reason")
    tensors_df = map_pictures(labelled_df, steps, [recipe.tensor], **options)
    typed_df = recipe.features_field.declare(LABEL_FIELD.declare(tensors_df))
    return PreprocessResult(typed_df, usable_df if statistic else None, *rest)


def store_features(
    df: DataFrame,
    key: str,
    recipe: Recipe,
    network: Network,
    *,
    augmented_epochs: int = 0,
    codec: Codec = PNG,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> StoredFeatures:
    """Run a frozen network over every valid photo and write its pooled features.

    With ``augmented_epochs``, each photo is decoded once and augmented separately for each epoch,
    and the output is partitioned by ``epoch``.
    """
    label_dict, photos_df = _encode_labels(df, key)
    features_df = map_pictures(
        photos_df,
        recipe.steps(TRAIN if augmented_epochs else VAL),
        [PooledFeatures(recipe.scaling, network)],
        codec=codec,
        seed=augmentation_seed(key, seed=seed),
        n_laps=augmented_epochs,
        on_error="keep",
    ).withColumnRenamed("lap", "epoch")
    manifest = {"recipe": recipe.name, "network": network.fingerprint}
    partition_cols = ["epoch"] if augmented_epochs else []
    return StoredFeatures(
        *_write_results(
            features_df, key, label_dict, output_dir, manifest, partition_cols
        )
    )


def _encode_labels(df: DataFrame, key: str) -> tuple[LabelDictionary, DataFrame]:
    """Return the label dictionary and the photos with a ``label_index`` or an error ``reason``."""
    photos_df = select_labelled(df, key)
    label_dict = LabelDictionary.build(photos_df)
    return label_dict, label_dict.encode(repartition_if_small(photos_df)).withColumn(
        "reason", label_error_reason()
    )


def _write_results(
    results_df: DataFrame,
    key: str,
    label_dict: LabelDictionary,
    output_dir: str | None,
    manifest: dict,
    partition_cols: Sequence[str] = (),
) -> tuple[str, DataFrame, DataFrame, DataFrame]:
    """Write the results and return the path, valid rows, label dictionary and quarantined rows."""
    spark = results_df.sparkSession
    path = folders.new_dir_path(
        spark, "prepared", output_dir or folders.cache_root(spark)
    )
    part_col = F.when(F.col("reason").isNull(), USABLE).otherwise(QUARANTINE)
    routed_df = results_df.withColumn("part", part_col)
    with default_settings(spark, get_scan_split_settings(spark)):
        materialized_df = folders.write_and_read_back(
            routed_df, f"{path}/photos", "part", *partition_cols
        )
    labels = label_dict.write(f"{path}/labels")
    folders.write_manifest(spark, path, manifest)
    usable_df = materialized_df.filter(F.col("part") == USABLE).drop(
        "part", "label", "reason", "content"
    )
    quarantine_df = materialized_df.filter(F.col("part") == QUARANTINE)
    return (
        path,
        usable_df,
        labels.read(spark),
        quarantine_df.select(key, "content", "label", "reason"),
    )
