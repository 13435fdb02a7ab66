"""Feature extraction, classifier training and batch inference on encoded photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting.minibatch import Method
from trainfeed.operators.pictures.steps import BOX_COLUMNS
from trainfeed.operators.sampling import TRAIN, VAL
from trainfeed.plans.classifier import (
    Classifier,
    feature_feed,
    train_classifier,
    train_to_convergence,
)
from trainfeed.plans.datasets import Datasets, prepare_datasets
from trainfeed.plans.preprocess import store_features
from trainfeed.plans.recipes import CHANNEL_FIRST, CHANNEL_LAST, Recipe
from trainfeed.plans.search import HeadTrialLog, search_rate, trial_table
from trainfeed.plans.wide_workflow import WideSettings, run_wide_workflow
from trainfeed.plans.workflow import Settings, run_workflow
from trainfeed.queries import inputs
from trainfeed.queries.inputs import WORKERS
from trainfeed.runtime import repartition_if_small
from trainfeed.sources import folders


def extract_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize each valid photo's pooled features and return them with their L2 norm.

    The channel-last backbone is frozen, so later training runs can reuse these features.
    """
    features_df = _materialize_features(spark, sf_dir, CHANNEL_LAST, augmented_epochs=0)
    sum_sq = F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x)
    return features_df.select(
        "photo_id", "label_index", "features", F.sqrt(sum_sq).alias("norm")
    )


def extract_features_augmented(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize channel-first backbone features for five augmented passes, one per epoch.

    Later training runs get different crops in every epoch without rerunning the backbone.
    """
    features_df = _materialize_features(spark, sf_dir, CHANNEL_FIRST, Schedule().epochs)
    return features_df.select(
        "photo_id", "epoch", "label_index", *BOX_COLUMNS, "flipped", "features"
    )


def classify_photos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the saved model's predicted label and probability for every photo, labelled or not.

    Photos with invalid files are retained with ``scored`` set to false.
    """
    photos_df = repartition_if_small(inputs.photos(spark, sf_dir).drop("label"))
    predictions_df = inputs.load_saved_classifier(spark, sf_dir).classify(photos_df)
    path = folders.new_dir_path(spark, "predictions", folders.cache_root(spark))
    return folders.write_and_read_back(predictions_df, path)


def train_classifier_chw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a linear head on the frozen channel-first backbone, with per-epoch augmentation.

    Valid photos are split 90/10 and cached. Returns one row for each of the five epochs, with the
    dataset sizes, learning rate, and training and validation loss and accuracy.
    """
    return _build_training_report(spark, sf_dir, CHANNEL_FIRST, Schedule(), "relay")


def train_classifier_hwc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``train_classifier_chw``, with the channel-last backbone and no augmentation."""
    return _build_training_report(spark, sf_dir, CHANNEL_LAST, Schedule(), "relay")


def train_classifier_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the channel-last classifier to convergence, distributing each step across the cluster.

    Use this for tables too large for sequential mini-batch training. Returns one row per split
    with the final head's loss and accuracy.
    """
    datasets = _prepare_photo_datasets(spark, sf_dir)
    backbone = inputs.network(spark, sf_dir, CHANNEL_LAST)
    _, metrics_df = train_to_convergence(spark, datasets, CHANNEL_LAST, backbone)
    return metrics_df


def train_distributed_chw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``train_classifier_chw``, averaging two workers' gradients at twice the learning rate.

    Returns one row per epoch and worker, with that worker's local training metrics.
    """
    schedule = Schedule(workers=WORKERS)
    return _build_training_report(
        spark, sf_dir, CHANNEL_FIRST, schedule, "lockstep", by_worker=True
    )


def train_distributed_hwc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``train_classifier_hwc`` on two workers, with all metrics averaged across workers."""
    return _build_training_report(
        spark, sf_dir, CHANNEL_LAST, Schedule(workers=WORKERS), "lockstep"
    )


def tune_classifier_chw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune the channel-first classifier's learning rate with two parallel random search trials.

    Both trials share the same split and features. The trial with the lower final-epoch validation
    loss is flagged as the best.
    """
    return _build_tuning_report(spark, sf_dir, CHANNEL_FIRST)


def tune_classifier_hwc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``tune_classifier_chw``, for the channel-last classifier."""
    return _build_tuning_report(spark, sf_dir, CHANNEL_LAST)


def workflow_chw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the channel-first workflow end to end: cache, train, tune, train on two workers and save.

    Returns one row per training run with its learning rate and final validation metrics. To make
    the workflow restartable, call ``run_workflow`` with your own output directory.
    """
    return _build_workflow_report(spark, sf_dir, CHANNEL_FIRST)


def workflow_hwc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``workflow_chw``, with the channel-last recipe."""
    return _build_workflow_report(spark, sf_dir, CHANNEL_LAST)


def workflow_wide_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the large-batch channel-last workflow on eight data-parallel workers: cache, tune, save.

    Returns one row per valid photo with its position in the cache and its loss under the best
    trial's head. To make it restartable, call ``run_wide_workflow`` with your own output directory.
    """
    cache_dir = folders.cache_root(spark)
    return run_wide_workflow(
        spark,
        inputs.table_path(sf_dir, "photos"),
        cache_dir,
        folders.new_dir_path(spark, "workflow", cache_dir),
        WideSettings(CHANNEL_LAST, inputs.network(spark, sf_dir, CHANNEL_LAST)),
    ).photos


def train_and_classify_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the photos, save and reload the model, and classify the deduplicated valid uploads.

    The uploads are held out from training, so their labels show how well the model generalises.
    """
    datasets = _prepare_photo_datasets(spark, sf_dir)
    backbone = inputs.network(spark, sf_dir, CHANNEL_LAST)
    trained_model, _ = train_classifier(
        spark, datasets, CHANNEL_LAST, backbone, method="relay"
    )
    model = Classifier.load(
        spark, trained_model.save(spark, folders.cache_root(spark)), backbone
    )
    uploads_df = inputs.table(spark, sf_dir, "photo_uploads").select(
        "upload_id", "label", "content"
    )
    deduplicated_df = repartition_if_small(uploads_df.distinct())
    return model.classify(deduplicated_df).filter("scored").drop("scored")


def _prepare_photo_datasets(spark: SparkSession, sf_dir: str) -> Datasets:
    return prepare_datasets(inputs.photos(spark, sf_dir), "photo_id")


def _materialize_features(
    spark: SparkSession, sf_dir: str, recipe: Recipe, augmented_epochs: int
) -> DataFrame:
    photos_df = inputs.photos(spark, sf_dir)
    backbone = inputs.network(spark, sf_dir, recipe)
    result = store_features(
        photos_df, "photo_id", recipe, backbone, augmented_epochs=augmented_epochs
    )
    return result.features


def _build_training_report(
    spark: SparkSession,
    sf_dir: str,
    recipe: Recipe,
    schedule: Schedule,
    method: Method,
    by_worker: bool = False,
) -> DataFrame:
    datasets = _prepare_photo_datasets(spark, sf_dir)
    backbone = inputs.network(spark, sf_dir, recipe)
    _, fit_result = train_classifier(
        spark, datasets, recipe, backbone, schedule, method=method
    )
    size_columns = [
        F.lit(datasets.n_rows).cast("long").alias("n_rows"),
        F.lit(datasets.n_classes).alias("n_classes"),
        F.lit(len(datasets.train)).cast("long").alias("n_train"),
        F.lit(schedule.steps(TRAIN, len(datasets.train)))
        .cast("long")
        .alias("train_steps"),
        F.lit(schedule.steps(VAL, len(datasets.val))).cast("long").alias("val_steps"),
    ]
    metric_columns = ["train_loss", "train_acc", "val_loss", "val_acc"]
    if by_worker:
        columns = "epoch", "shard", "lr", *size_columns, *metric_columns, "weight_norm"
        return fit_result.worker_history(spark).select(*columns)
    return fit_result.history(spark).select(
        "epoch", "lr", *size_columns, *metric_columns
    )


def _build_tuning_report(spark: SparkSession, sf_dir: str, recipe: Recipe) -> DataFrame:
    datasets = _prepare_photo_datasets(spark, sf_dir)
    backbone = inputs.network(spark, sf_dir, recipe)
    with feature_feed(spark, datasets, recipe, backbone, Schedule()) as feed:
        trials = search_rate(HeadTrialLog(feed, recipe.optimizer, method="relay"))
    n_rows = F.lit(datasets.n_rows).cast("long").alias("n_rows")
    return trial_table(spark, trials).select(
        "trial_id", n_rows, "lr", "loss", "status", "is_best"
    )


def _build_workflow_report(
    spark: SparkSession, sf_dir: str, recipe: Recipe
) -> DataFrame:
    cache_dir = folders.cache_root(spark)
    return run_workflow(
        spark,
        inputs.table_path(sf_dir, "photos"),
        cache_dir,
        folders.new_dir_path(spark, "workflow", cache_dir),
        Settings(recipe, inputs.network(spark, sf_dir, recipe)),
    ).stages
