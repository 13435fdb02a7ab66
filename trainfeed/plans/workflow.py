"""Resumable end-to-end workflow: caching, baseline training, tuning and distributed training.

Each stage commits one directory under the output directory. A rerun skips completed stages, and an
interrupted fit resumes from its last epoch. Feature extraction, the most expensive step, is a
separate stage. For large tables, see ``wide_workflow``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trainfeed.functions.draws import DEFAULT_SEED
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting.feeds import Feed
from trainfeed.operators.fitting.minibatch import Method, fit_head
from trainfeed.operators.fitting.progress import Fit
from trainfeed.operators.networks import Network
from trainfeed.operators.pictures.codecs import PNG, Codec
from trainfeed.plans.classifier import Classifier, feature_feed, attach_labels
from trainfeed.plans.datasets import Datasets, prepare_datasets
from trainfeed.plans.recipes import Recipe
from trainfeed.plans.search import (
    HeadTrialLog,
    SearchSettings,
    Trial,
    get_best_trial,
    search_rate,
)
from trainfeed.plans.stages import StageCheckpoints, table_fingerprint
from trainfeed.runtime import create_local_dataframe
from trainfeed.sources import folders
from trainfeed.sources.tables import read_labelled

_RESULT_SCHEMA = """
    stage string, workers int, n_rows bigint, n_classes int, n_train bigint,
    lr double, val_loss double, val_acc double, is_best boolean
"""


@dataclass(frozen=True)
class Settings:
    """``schedule.workers`` applies to the final stage; the baseline fit and trials use one worker.

    Single-worker fits use ``one_worker_method``, and the final stage uses ``shared_method``.
    With ``use_best_rate``, the final stage uses the best trial's learning rate, not the recipe's.
    """

    recipe: Recipe
    network: Network
    key: str = "photo_id"
    table_format: str = "parquet"
    codec: Codec = PNG
    schedule: Schedule = Schedule(workers=2)
    search: SearchSettings = SearchSettings()
    use_best_rate: bool = False
    seed: int = DEFAULT_SEED
    one_worker_method: Method = "relay"
    shared_method: Method = "lockstep"

    def describe(self) -> str:
        """Describe the settings that must match for an interrupted run to resume."""
        identifiers = (
            self.recipe.describe(),
            self.network.fingerprint,
            self.key,
            self.codec.name,
        )
        return repr(
            (*identifiers, self.schedule, self.search, self.use_best_rate, self.seed)
        )


class WorkflowResult(NamedTuple):
    """Per-stage results, and the paths of the final model (with labels) and the cached datasets."""

    stages: DataFrame
    model_path: str
    datasets_path: str


def run_workflow(
    spark: SparkSession,
    table_path: str,
    cache_dir: str,
    output_dir: str,
    settings: Settings,
) -> WorkflowResult:
    """Run or resume all stages on a single train/validation split of the table."""
    photos_df = read_labelled(spark, table_path, settings.key, settings.table_format)
    stages = StageCheckpoints(
        spark, output_dir, f"{table_fingerprint(photos_df)}, {settings.describe()}"
    )
    return _Workflow(spark, photos_df, cache_dir, stages, settings).run()


@dataclass
class _Workflow:
    spark: SparkSession
    photos: DataFrame
    cache_dir: str
    stages: StageCheckpoints
    settings: Settings

    def run(self) -> WorkflowResult:
        counts = self.cache["n_rows"], self.cache["n_classes"], self.cache["n_train"]
        baseline_result = self.stages.run("train", self._train)
        trials = [
            Trial(*trial) for trial in self.stages.run("tune", self._tune)["trials"]
        ]
        best = get_best_trial(trials)
        final_result = self.stages.run(
            "distributed", partial(self._train_distributed, best)
        )

        rows = [("train", 1, *counts, *baseline_result["metrics"], False)]
        for trial in trials:
            metrics = trial.lr, trial.loss, trial.accuracy
            rows.append(
                (f"trial_{trial.trial_id}", 1, *counts, *metrics, trial == best)
            )
        workers = self.settings.schedule.workers
        rows.append(("distributed", workers, *counts, *final_result["metrics"], False))
        report = self.stages.run("results", partial(self._report, rows))
        results_df = self.spark.read.schema(_RESULT_SCHEMA).parquet(report["path"])
        return WorkflowResult(results_df, final_result["model"], self.cache["path"])

    @cached_property
    def cache(self) -> dict:
        return self.stages.run("cache", self._cache)

    @cached_property
    def datasets(self) -> Datasets:
        return Datasets.open(self.spark, self.cache["path"])

    @cached_property
    def feed(self) -> Feed:
        """The features shared by all fits, opened lazily when a stage still needs to train."""
        return Feed.open(self.spark, self.stages.run("features", self._extract)["path"])

    @property
    def one_worker(self) -> Schedule:
        return replace(self.settings.schedule, workers=1)

    def _cache(self, _: str) -> dict:
        settings = self.settings
        datasets = prepare_datasets(
            self.photos,
            settings.key,
            self.cache_dir,
            settings.codec,
            seed=settings.seed,
            workers=settings.schedule.workers,
        )
        counts = {
            "n_rows": datasets.n_rows,
            "n_classes": datasets.n_classes,
            "n_train": len(datasets.train),
        }
        return {"path": datasets.path, **counts}

    def _extract(self, _: str) -> dict:
        settings = self.settings
        settings.schedule.check_trainable(
            len(self.datasets.train), len(self.datasets.val)
        )
        feed_args = settings.recipe, settings.network, settings.schedule, settings.codec
        return {
            "path": feature_feed(
                self.spark, self.datasets, *feed_args, self.cache_dir
            ).path
        }

    def _train(self, _: str) -> dict:
        optimizer = self.settings.recipe.optimizer
        checkpoint_dir = f"{self.stages.output_dir}/first-epochs"
        method = self.settings.one_worker_method
        fit = fit_head(self.feed, optimizer, self.one_worker, checkpoint_dir, method)
        return {"metrics": _last_metrics(fit)}

    def _tune(self, _: str) -> dict:
        optimizer = self.settings.recipe.optimizer
        trials_dir = f"{self.stages.output_dir}/trials"
        method = self.settings.one_worker_method
        trial_log = HeadTrialLog(
            self.feed, optimizer, self.one_worker, trials_dir, method
        )
        return {"trials": search_rate(trial_log, self.settings.search)}

    def _train_distributed(self, best: Trial | None, folder: str) -> dict:
        settings = self.settings
        optimizer = self.settings.recipe.optimizer
        if settings.use_best_rate:
            if best is None:
                raise ValueError("every trial failed, so there is no best rate")
            optimizer = replace(optimizer, rate=best.lr)
        checkpoint_dir = f"{self.stages.output_dir}/last-epochs"
        method = settings.shared_method
        fit = fit_head(self.feed, optimizer, settings.schedule, checkpoint_dir, method)
        head = attach_labels(self.spark, fit.head, self.datasets)
        model_path = Classifier(settings.recipe, settings.network, head).save(
            self.spark, folder
        )
        return {"metrics": _last_metrics(fit), "model": model_path}

    def _report(self, rows: list[tuple], folder: str) -> dict:
        folders.write_table(
            create_local_dataframe(self.spark, rows, _RESULT_SCHEMA).coalesce(1), folder
        )
        return {"path": folder}


def _last_metrics(fit: Fit) -> list[float]:
    last_epoch = fit.epochs[-1]
    return [last_epoch.lr, last_epoch.val_loss, last_epoch.val_acc]
