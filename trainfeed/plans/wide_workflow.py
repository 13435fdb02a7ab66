"""Train, tune and save a classifier from a photo table, distributing every step across workers.

Photos are cached by shard and their features are extracted once. One head per learning rate is then
fitted from shared scans, and the best on the validation set is saved. A rerun skips completed
stages and epochs, and rejects checkpoints written with different input data or settings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.functions.draws import DEFAULT_SEED
from trainfeed.functions.scalars import div
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting.feeds import Feed, store_feed
from trainfeed.operators.fitting.minibatch import fit_heads_on_all_validation_rows
from trainfeed.operators.networks import Network
from trainfeed.operators.pictures.codecs import PNG, Codec
from trainfeed.operators.scoring import score_heads
from trainfeed.operators.tuning import GRID_RATES
from trainfeed.plans.classifier import (
    Classifier,
    feature_width,
    attach_labels,
    photo_features,
)
from trainfeed.plans.datasets import Datasets, prepare_datasets
from trainfeed.plans.recipes import Recipe
from trainfeed.plans.search import TrialLog, TrialResult, get_best_trial, trial_table
from trainfeed.plans.stages import StageCheckpoints, table_fingerprint
from trainfeed.sources.cache import CachedDataset, cache_dataset
from trainfeed.sources.tables import read_labelled


@dataclass(frozen=True)
class WideSettings:
    """``rates`` are single-worker learning rates. Without ``batch_size``, an epoch is 4 steps."""

    recipe: Recipe
    network: Network
    rates: Sequence[float] = GRID_RATES
    workers: int = 8
    batch_size: int | None = None
    epochs: int = 5
    key: str = "photo_id"
    table_format: str = "parquet"
    codec: Codec = PNG
    seed: int = DEFAULT_SEED

    def describe(self) -> str:
        """Describe the settings that must match for an interrupted run to resume."""
        identifiers = (
            self.recipe.describe(),
            self.network.fingerprint,
            self.key,
            self.codec.name,
        )
        return repr(
            (
                *identifiers,
                *self.rates,
                self.workers,
                self.batch_size,
                self.epochs,
                self.seed,
            )
        )

    def schedule(self, n_train: int) -> Schedule:
        """Return the batch schedule for a training set of ``n_train`` rows."""
        if self.batch_size is None:
            return Schedule.wide(n_train, self.workers, epochs=self.epochs)
        return Schedule(self.epochs, self.batch_size, self.workers)


class WideWorkflowResult(NamedTuple):
    """Each valid photo's shard position and loss under the saved model, all trials, and paths."""

    photos: DataFrame
    trials: DataFrame
    model_path: str
    datasets_path: str


def run_wide_workflow(
    spark: SparkSession,
    table_path: str,
    cache_dir: str,
    output_dir: str,
    settings: WideSettings,
) -> WideWorkflowResult:
    """Run or resume all stages, then score the photos with the reloaded model."""
    recipe = settings.recipe
    network = settings.network
    key, workers = settings.key, settings.workers
    photos_df = read_labelled(spark, table_path, key, settings.table_format)
    stages = StageCheckpoints(
        spark, output_dir, f"{table_fingerprint(photos_df)}, {settings.describe()}"
    )

    def cache_photos(_: str) -> dict:
        options = {"codec": settings.codec, "seed": settings.seed, "workers": workers}
        return {"path": prepare_datasets(photos_df, key, cache_dir, **options).path}

    datasets = Datasets.open(spark, stages.run("cache", cache_photos)["path"])
    schedule = settings.schedule(len(datasets.train))

    def extract_features(_: str) -> dict:
        extracted_df = photo_features(
            spark, datasets, recipe, network, schedule.epochs, settings.codec
        )
        return {"path": cache_dataset(extracted_df, cache_dir, "features").path}

    features_df = CachedDataset.open(
        spark, stages.run("features", extract_features)["path"]
    ).read(spark)

    def build_feed(_: str) -> dict:
        shape = feature_width(recipe, network), datasets.n_classes, workers
        return {"path": store_feed(features_df, *shape, cache_dir=cache_dir).path}

    def tune(stage_dir: str) -> dict:
        feed = Feed.open(spark, stages.run("feed", build_feed)["path"])
        optimizers = [replace(recipe.optimizer, rate=rate) for rate in settings.rates]
        fits = fit_heads_on_all_validation_rows(
            feed, optimizers, schedule, f"{output_dir}/epochs"
        )
        trials = TrialLog(spark, stages.settings, stage_dir).record(
            [TrialResult.of(fit) for fit in fits]
        )
        best = get_best_trial(trials)
        if best is None:
            raise ValueError("no trial ended with a finite loss")
        model = Classifier(
            recipe, network, attach_labels(spark, fits[best.trial_id].head, datasets)
        )
        cached_trials = cache_dataset(
            trial_table(spark, trials).coalesce(1), stage_dir, "trials"
        )
        return {
            "model": model.save(spark, stage_dir),
            "trials": cached_trials.path,
            "rate": best.lr,
        }

    tuning_result = stages.run("tune", tune)
    head = Classifier.load(spark, tuning_result["model"], network, recipe).head
    scored_df = score_heads(
        features_df.filter("lap = 0").drop("lap"), {"best": head}
    ).select(
        key,
        "split",
        (F.col("position") % workers).cast("int").alias("shard"),
        div(F.col("position"), workers).alias("local_pos"),
        "label_index",
        F.lit(tuning_result["rate"]).alias("best_lr"),
        "loss",
    )
    trials_df = CachedDataset.open(spark, tuning_result["trials"]).read(spark)
    return WideWorkflowResult(
        scored_df, trials_df, tuning_result["model"], datasets.path
    )
