"""Image classifiers: a frozen network followed by a linear head.

Only the head is trained, so feature extraction does not depend on its weights. Features are
precomputed on all cores for every training pass; fitting then reads only the small feature vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting.feeds import StoredSplit, Feed, store_feed
from trainfeed.operators.fitting.full_batch import DEFAULT_PENALTY, fit_converged
from trainfeed.operators.fitting.minibatch import Method, fit_head
from trainfeed.operators.fitting.progress import Fit
from trainfeed.operators.heads import LinearHead
from trainfeed.operators.networks import Network
from trainfeed.operators.pictures.codecs import PNG, Codec
from trainfeed.operators.pictures.outputs import PooledFeatures, Prediction
from trainfeed.operators.pictures.stage import augmentation_seed, map_pictures
from trainfeed.operators.sampling import TRAIN, VAL
from trainfeed.operators.scoring import evaluate, score_heads
from trainfeed.plans.datasets import Datasets
from trainfeed.plans.recipes import RECIPES, Recipe
from trainfeed.sources import folders


@dataclass(frozen=True)
class Classifier:
    """The recipe, network and head used for inference. ``head.labels`` is the label dictionary."""

    recipe: Recipe
    network: Network
    head: LinearHead

    def classify(self, images_df: DataFrame, codec: Codec = PNG) -> DataFrame:
        """Replace ``content`` with ``scored``, ``predicted_label`` and ``confidence``.

        Invalid files are not scored and get nulls. Requires no shuffle and supports streaming.
        """
        passthrough_cols = images_df.drop("content").columns
        predictions_df = map_pictures(
            images_df.select(F.struct(*passthrough_cols).alias("kept"), "content"),
            self.recipe.eval_steps,
            [Prediction(PooledFeatures(self.recipe.scaling, self.network), self.head)],
            codec=codec,
            on_error="keep",
        )
        is_scored = F.col("reason").isNull().alias("scored")
        return predictions_df.select(
            "kept.*", is_scored, "predicted_label", "confidence"
        )

    def save(self, spark: SparkSession, output_dir: str) -> str:
        """Write the head and labels to a new directory under ``output_dir`` and return its path."""
        path = folders.new_dir_path(spark, "model", output_dir)
        folders.write_table(self.head.to_table(spark).coalesce(1), path)
        manifest = {"recipe": self.recipe.name, "network": self.network.fingerprint}
        folders.write_manifest(spark, path, manifest)
        return path

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        network: Network,
        recipe: Recipe | None = None,
    ) -> Classifier:
        """Load a saved classifier, given the network and any custom recipe it was trained with."""
        manifest = folders.read_manifest(spark, path)
        recipe = recipe or RECIPES.get(manifest["recipe"])
        if recipe is None or manifest != {
            "recipe": recipe.name,
            "network": network.fingerprint,
        }:
            raise ValueError(
                f"{path} was trained with another recipe or network: {manifest}"
            )
        return cls(recipe, network, LinearHead.from_table(spark.read.parquet(path)))


def feature_feed(
    spark: SparkSession,
    datasets: Datasets,
    recipe: Recipe,
    network: Network,
    schedule: Schedule,
    codec: Codec = PNG,
    cache_dir: str | None = None,
) -> Feed:
    """Extract features from the cached photos and store them in read order.

    If the recipe augments, a newly augmented copy of the training set is stored for each epoch.
    Images are decoded map-side; only the features are shuffled.
    """
    features_df = photo_features(
        spark, datasets, recipe, network, schedule.epochs, codec
    )
    n_features = feature_width(recipe, network)
    n_laps = schedule.epochs if recipe.augments else 1
    expected_splits = {
        TRAIN: StoredSplit(len(datasets.train), n_laps),
        VAL: StoredSplit(len(datasets.val)),
    }
    return store_feed(
        features_df,
        n_features,
        datasets.n_classes,
        schedule.workers,
        cache_dir=cache_dir,
        expected=expected_splits,
    )


def attach_labels(
    spark: SparkSession, head: LinearHead, datasets: Datasets
) -> LinearHead:
    """Return the fitted head with the class labels of the datasets it was trained on."""
    if head.n_classes != datasets.n_classes:
        raise ValueError(
            f"the head has {head.n_classes} classes, the sets {datasets.n_classes}"
        )
    labels = datasets.labels.read(spark).toArrow().sort_by("label_index")["label"]
    return LinearHead(head.params, tuple(labels.to_pylist()))


def train_classifier(
    spark: SparkSession,
    datasets: Datasets,
    recipe: Recipe,
    network: Network,
    schedule: Schedule = Schedule(),
    codec: Codec = PNG,
    checkpoint_dir: str | None = None,
    method: Method = "workers",
) -> tuple[Classifier, Fit]:
    """Train on the cached datasets, validating after each epoch. Return the model and history."""
    schedule.check_trainable(len(datasets.train), len(datasets.val))
    with feature_feed(spark, datasets, recipe, network, schedule, codec) as feed:
        fit = fit_head(feed, recipe.optimizer, schedule, checkpoint_dir, method)
    return Classifier(recipe, network, attach_labels(spark, fit.head, datasets)), fit


def train_to_convergence(
    spark: SparkSession,
    datasets: Datasets,
    recipe: Recipe,
    network: Network,
    penalty: float = DEFAULT_PENALTY,
    n_laps: int = 1,
    codec: Codec = PNG,
) -> tuple[Classifier, DataFrame]:
    """Train full-batch, with no learning rate to tune: each step scans all features in parallel.

    If the recipe augments, training uses ``n_laps`` augmented copies of each photo. Returns the
    model and its ``n_rows``, ``loss`` and ``accuracy`` for each ``split``.
    """
    features_df = photo_features(spark, datasets, recipe, network, n_laps, codec)
    with folders.temporary_dir(spark, "features") as path:
        materialized_df = folders.write_and_read_back(
            features_df.select("split", "label_index", "features"), path
        )
        train_df = materialized_df.filter(F.col("split") == TRAIN)
        head = fit_converged(
            train_df, feature_width(recipe, network), datasets.n_classes, penalty
        )
        split_metrics_df = evaluate(
            score_heads(materialized_df, {"fitted": head}), ["split"]
        )
        metrics = split_metrics_df.select(
            "split", "n_rows", "loss", "accuracy"
        ).toArrow()
    model = Classifier(recipe, network, attach_labels(spark, head, datasets))
    return model, spark.createDataFrame(metrics)


def photo_features(
    spark: SparkSession,
    datasets: Datasets,
    recipe: Recipe,
    network: Network,
    n_laps: int,
    codec: Codec,
) -> DataFrame:
    """Extract features from the cached photos, ``n_laps`` per training photo if augmenting."""

    def extract_split_features(split: str, n_laps: int) -> DataFrame:
        features_df = map_pictures(
            datasets.read(spark, split),
            recipe.steps(split),
            [PooledFeatures(recipe.scaling, network)],
            codec=codec,
            seed=augmentation_seed(datasets.key, seed=datasets.seed),
            n_laps=n_laps,
            on_error="fail",
        )
        return features_df.select(
            "split", datasets.key, "position", "lap", "label_index", "features"
        )

    return extract_split_features(TRAIN, n_laps if recipe.augments else 1).unionByName(
        extract_split_features(VAL, 1)
    )


def feature_width(recipe: Recipe, network: Network) -> int:
    """Infer the feature dimension by running the network on an all-zero image."""
    dummy_image = np.zeros((3, recipe.side, recipe.side), np.uint8)
    return len(network.pooled(recipe.scaling(dummy_image)))
