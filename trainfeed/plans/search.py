"""Tune a learning rate, or any positive value, in checkpointed waves of parallel trials."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trainfeed.functions.draws import DEFAULT_SEED
from trainfeed.kernels.momentum import Optimizer
from trainfeed.operators import tuning
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting.feeds import Feed
from trainfeed.operators.fitting.minibatch import Method, fit_heads
from trainfeed.operators.fitting.progress import Fit
from trainfeed.runtime import create_local_dataframe
from trainfeed.sources import folders

_TRIAL_SCHEMA = """
    trial_id bigint, wave int, lr double, loss double, accuracy double, status string, error string
"""


class Trial(NamedTuple):
    """A learning rate and its final-epoch validation metrics. A non-finite loss fails the trial."""

    trial_id: int
    wave: int
    lr: float
    loss: float | None
    accuracy: float | None
    status: str
    error: str | None = None


class TrialResult(NamedTuple):
    """The result of evaluating one hyperparameter value."""

    value: float
    loss: float
    accuracy: float | None = None
    error: str | None = None

    @classmethod
    def of(cls, fit: Fit) -> TrialResult:
        """Build a result from a fit's learning rate and final-epoch validation metrics."""
        return cls(fit.optimizer.rate, fit.epochs[-1].val_loss, fit.epochs[-1].val_acc)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for a search that runs ``n_trials`` trials, ``parallelism`` at a time.

    Rates are sampled randomly until ``n_random`` trials have run, then by the Parzen estimator.
    """

    n_trials: int = 2
    parallelism: int = 2
    n_random: int = 4
    parzen: tuning.ParzenEstimator = tuning.ParzenEstimator()
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.n_trials, self.parallelism) < 1:
            raise ValueError(f"a search needs at least one trial at a time: {self}")


def get_best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the lowest-loss successful trial (lowest id on ties), or None if all failed."""
    return next(iter(_rank_successful_trials(trials)), None)


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return the trials as a DataFrame with ``is_best`` and the running minimum ``best_loss``."""
    best, rows = get_best_trial(trials), []
    for index, trial in enumerate(trials):
        running_best = get_best_trial(trials[: index + 1])
        rows.append((*trial, trial == best, running_best and running_best.loss))
    return create_local_dataframe(
        spark, rows, f"{_TRIAL_SCHEMA}, is_best boolean, best_loss double"
    )


class TrialLog:
    """A log that persists each wave of trials before the next begins.

    When opened on the directory of an interrupted search with the same ``settings``, it restores
    the completed waves.
    """

    def __init__(
        self, spark: SparkSession, settings: str, folder: str | None = None
    ) -> None:
        self.spark, self.settings = spark, settings
        self.folder = folder or folders.new_dir_path(spark, "trials")
        self.trials: list[Trial] = []
        for path in sorted(folders.iter_committed_dirs(spark, self.folder, "wave-")):
            manifest = folders.read_manifest(spark, path)
            if manifest["settings"] != settings:
                raise ValueError(
                    f"{path} belongs to another search: {manifest['settings']}"
                )
            self.trials += [Trial(**trial) for trial in manifest["trials"]]

    def record(self, results: Sequence[TrialResult]) -> list[Trial]:
        """Assign trial ids and persist one wave. Trials with non-finite loss are marked failed."""
        wave = self.trials[-1].wave + 1 if self.trials else 0
        trials = []
        for trial_id, (rate, loss, accuracy, error) in enumerate(
            results, len(self.trials)
        ):
            if math.isfinite(loss):
                trials.append(Trial(trial_id, wave, rate, loss, accuracy, tuning.OK))
            else:
                error = error or f"the loss is {loss}"
                trials.append(
                    Trial(trial_id, wave, rate, None, accuracy, tuning.FAILED, error)
                )
        manifest = {
            "settings": self.settings,
            "trials": [trial._asdict() for trial in trials],
        }
        path = folders.new_dir_path(self.spark, f"wave-{wave:06d}", self.folder)
        folders.write_manifest(self.spark, path, manifest)
        self.trials += trials
        return trials


class HeadTrialLog(TrialLog):
    """A trial log for a search that fits heads on a single stored feed."""

    def __init__(
        self,
        feed: Feed,
        optimizer: Optimizer = Optimizer(),
        schedule: Schedule = Schedule(),
        folder: str | None = None,
        method: Method = "workers",
    ) -> None:
        super().__init__(
            feed.spark, f"{feed.describe()}, {optimizer}, {schedule}", folder
        )
        self.feed = feed
        self.optimizer = optimizer
        self.schedule = schedule
        self.method = method

    def run_wave(self, rates: Sequence[float]) -> list[Trial]:
        """Fit one head per learning rate concurrently and record the results."""
        optimizers = [replace(self.optimizer, rate=rate) for rate in rates]
        fits = fit_heads(self.feed, optimizers, self.schedule, method=self.method)
        return self.record([TrialResult.of(fit) for fit in fits])


def search_rate(
    trial_log: HeadTrialLog, settings: SearchSettings = SearchSettings()
) -> list[Trial]:
    """Run the remaining waves of a learning rate search and return all its trials."""
    spark = trial_log.feed.spark
    search_df = create_local_dataframe(spark, [(0,)], "search_id bigint")
    sampled_df = tuning.sample_rates(
        search_df, settings.n_trials, settings.parzen.space, settings.seed
    )
    random_rates = sampled_df.toArrow().sort_by("candidate")["lr"].to_pylist()
    while (n_completed := len(trial_log.trials)) < settings.n_trials:
        fallback = random_rates[n_completed : n_completed + settings.parallelism]
        candidates = (
            _rank_candidates(spark, trial_log.trials, settings)
            if n_completed >= settings.n_random
            else []
        )
        trial_log.run_wave((candidates + fallback)[: len(fallback)])
    return trial_log.trials


def search_objective(
    trial_log: TrialLog,
    objective: Callable[[float], float],
    initial_values: Sequence[float],
    n_trials: int,
    parallelism: int = 2,
    parzen: tuning.ParzenEstimator = tuning.ParzenEstimator(),
) -> list[Trial]:
    """Minimise a custom objective and return all trials; ``get_best_trial`` selects the best.

    The first trials use ``initial_values``. Later trials use the estimator's best untried
    candidate, or the lowest one until two trials have succeeded. ``parallelism`` trials run
    concurrently in threads, so the objective can be a Spark job of any size. An exception or
    non-finite result fails only that trial. The search stops early if the candidates run out.
    """

    def run_trial(value: float) -> TrialResult:
        try:
            return TrialResult(value, float(objective(value)))
        except Exception as error:
            return TrialResult(value, math.nan, error=repr(error))

    thread_target = inheritable_thread_target(trial_log.spark)(run_trial)
    with ThreadPoolExecutor(parallelism) as pool:
        while (n_completed := len(trial_log.trials)) < n_trials:
            wave_size = min(parallelism, n_trials - n_completed)
            wave_values = _fill_wave(
                trial_log,
                initial_values[n_completed : n_completed + wave_size],
                wave_size,
                parzen,
            )
            if not wave_values:
                break
            trial_log.record(list(pool.map(thread_target, wave_values)))
    return trial_log.trials


def _fill_wave(
    trial_log: TrialLog,
    initial_values: Sequence[float],
    wave_size: int,
    parzen: tuning.ParzenEstimator,
) -> list[float]:
    """Pad ``initial_values`` to ``wave_size`` with the best untried candidates (lowest on ties)."""
    wave_values = list(initial_values)
    ratios = (
        _compute_density_ratios(trial_log.spark, trial_log.trials, parzen)
        if len(wave_values) < wave_size
        else {}
    )
    untried = ratios or dict.fromkeys(parzen.candidates(), 1.0)
    for _ in range(len(wave_values), wave_size):
        used_values = [*wave_values, *(trial.lr for trial in trial_log.trials)]
        untried = {
            x: untried[x]
            for x in untried
            if not any(math.isclose(x, other) for other in used_values)
        }
        tie_threshold = tuning.TIED_RATIO * max(untried.values(), default=0)
        wave_values += sorted(
            value for value, ratio in untried.items() if ratio >= tie_threshold
        )[:1]
    return wave_values


def _compute_density_ratios(
    spark: SparkSession, trials: Sequence[Trial], parzen: tuning.ParzenEstimator
) -> dict:
    """Return each candidate's good-to-bad density ratio; empty until two trials have succeeded."""
    successful_trials = _rank_successful_trials(trials)
    ranked_df = create_local_dataframe(
        spark,
        [
            (0, trial.lr, position, len(successful_trials))
            for position, trial in enumerate(successful_trials)
        ],
        "search_id bigint, lr double, position bigint, group_size bigint",
    )
    candidates_df = tuning.candidate_ratios(ranked_df, parzen)
    return dict(candidates_df.select("next_lr", "density_ratio").collect())


def _rank_candidates(
    spark: SparkSession, trials: Sequence[Trial], settings: SearchSettings
) -> list[float]:
    """Return the estimator's candidates, best first; empty until two trials have succeeded.

    Near-duplicate rates add little information, so a candidate must be a minimum distance from
    tried rates and higher-ranked candidates. That distance shrinks as the number of trials grows.
    """
    ratios = _compute_density_ratios(spark, trials, settings.parzen)
    space = settings.parzen.space
    tried_rates = [trial.lr for trial in trials]
    selected_rates = []
    spacing_factor = math.exp((space.high - space.low) / (4 * len(trials)))
    for rate in sorted(ratios, key=lambda rate: (-ratios[rate], rate)):
        if not any(
            1 / spacing_factor < other / rate < spacing_factor
            for other in tried_rates + selected_rates
        ):
            selected_rates.append(rate)
    return selected_rates


def _rank_successful_trials(trials: Sequence[Trial]) -> list[Trial]:
    successful_trials = (trial for trial in trials if trial.status == tuning.OK)
    return sorted(successful_trials, key=lambda trial: (trial.loss, trial.trial_id))
