"""Queries that report on past learning rate searches and run new ones on the feature vectors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.kernels.momentum import Optimizer
from trainfeed.operators import scoring, tuning
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting.minibatch import fit_head
from trainfeed.operators.heads import LinearHead
from trainfeed.operators.sampling import TRAIN, VAL
from trainfeed.operators.tuning import GRID_RATES
from trainfeed.plans.search import (
    TrialLog,
    HeadTrialLog,
    SearchSettings,
    get_best_trial,
    search_objective,
    search_rate,
    trial_table,
)
from trainfeed.queries import inputs
from trainfeed.queries.fitting import build_feature_feed
from trainfeed.queries.inputs import LARGE_BATCH_WORKERS, WORKERS, uniform_sql
from trainfeed.sources import folders

_RANKED_SUCCESSFUL_TRIALS_SQL = """
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY loss, trial_id) AS place,
           count(*) OVER (PARTITION BY search_id) AS n_ok
    FROM (SELECT DISTINCT * FROM trials) WHERE status = 'ok' AND isfinite(loss)
"""

BEST_TRIAL_SQL = f"""
    SELECT search_id, coalesce(n_ok, 0) AS n_ok, trial_id, lr, loss
    FROM (SELECT DISTINCT search_id FROM trials)
    LEFT JOIN (SELECT * FROM ({_RANKED_SUCCESSFUL_TRIALS_SQL}) WHERE place = 1) USING (search_id)
"""


def best_trial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lowest-loss successful trial and its learning rate for each search.

    A successful trial has status ok and a finite loss. Searches without one get nulls.
    """
    return tuning.best_trials(
        tuning.deduplicate_trials(inputs.table(spark, sf_dir, "trials"))
    )


TUNE_CANDIDATES_SQL = f"""
    SELECT search_id, candidate, exp(-10 + 6 * {uniform_sql("lr", "search_id", "candidate")}) AS lr
    FROM (SELECT search_id, unnest([0, 1]) AS candidate FROM trials GROUP BY search_id)
"""


def tune_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample two candidate learning rates per search, log-uniformly between e^-10 and e^-4."""
    searches_df = inputs.table(spark, sf_dir, "trials").select("search_id").distinct()
    return tuning.sample_rates(searches_df, n_rates=2)


PROPOSE_NEXT_RATES_SQL = f"""
    WITH bumps AS (
        SELECT search_id, n_ok, (n_ok + 3) // 4 AS n_good, place <= n_good AS good, x,
               exp(-2 * (x - ln(lr)) ^ 2) * 2 / sqrt(2 * pi()) AS bump
        FROM (SELECT *, unnest(range(-100, -39)) / 10 AS x FROM ({_RANKED_SUCCESSFUL_TRIALS_SQL}))
        WHERE n_ok >= 2
    ), ratios AS (
        SELECT search_id, n_ok, n_good, exp(x) AS next_lr,
               ((1 / 6 + sum(bump) FILTER (good)) / (n_good + 1))
               / ((1 / 6 + sum(bump) FILTER (NOT good)) / (n_ok - n_good + 1)) AS density_ratio
        FROM bumps GROUP BY search_id, n_ok, n_good, x
    ), tied AS (
        SELECT * FROM ratios
        QUALIFY density_ratio >= 0.999999 * max(density_ratio) OVER (PARTITION BY search_id)
    )
    SELECT * FROM tied QUALIFY next_lr = min(next_lr) OVER (PARTITION BY search_id)
"""


def propose_next_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propose the next learning rate for each search based on its previous losses.

    Selects the candidate that maximizes the density ratio of the best 25% of trials to the rest
    (see ``ParzenEstimator``). Searches with fewer than two successful trials are omitted.
    """
    return tuning.propose_rates(inputs.table(spark, sf_dir, "trials"))


def tune_trials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search seven learning rates in parallel and flag the lowest final validation loss."""
    with build_feature_feed(spark, sf_dir) as feed:
        trials = HeadTrialLog(feed, method="relay").run_wave(GRID_RATES)
    return trial_table(spark, trials).select(
        "trial_id", "lr", "loss", "status", "is_best"
    )


def tune_wide_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search seven base learning rates with the large-batch schedule of ``fit_wide_steps``.

    Flags the lowest final validation loss. The tasks of each step update all seven heads, so the
    search reads no more data than a single fit.
    """
    with build_feature_feed(spark, sf_dir, LARGE_BATCH_WORKERS) as feed:
        schedule = Schedule.wide(feed.cycles[TRAIN].n_rows, LARGE_BATCH_WORKERS)
        trials = HeadTrialLog(feed, schedule=schedule).run_wave(GRID_RATES)
    return trial_table(spark, trials).drop("wave", "error", "best_loss")


def tune_custom_objective(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrate an overconfident head by finding the logit scale that minimizes validation loss.

    Runs twelve trials, two at a time, each as a Spark job. The objective raises for factors below
    0.0001, which fails the trial without stopping the search.
    """
    head = inputs.load_saved_head(spark, sf_dir, "overshot")
    with folders.temporary_checkpointer(spark, "calibration") as checkpoint:
        val_df = checkpoint(
            inputs.read_valid_samples(spark, sf_dir, VAL).select(
                "label_index", "features"
            )
        )

        def compute_validation_loss(factor: float) -> float:
            if factor < 0.0001:
                raise ValueError(f"a factor of {factor} would flatten the scores")
            scored_df = scoring.score_heads(
                val_df, {"scaled": LinearHead(head.params * factor)}
            )
            (loss,) = scored_df.agg(F.avg("loss")).first()
            if loss is None:
                raise ValueError("there are no validation rows")
            return loss

        initial_factors = [math.exp(exponent) for exponent in (-10, -8, -7, -5)]
        trials = search_objective(
            TrialLog(spark, "calibration"), compute_validation_loss, initial_factors, 12
        )
    trials_df = trial_table(spark, trials).withColumnRenamed("lr", "factor")
    return trials_df.select("trial_id", "wave", "factor", "loss", "status", "is_best")


def tune_adaptive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an adaptive learning rate search of twelve trials, two at a time.

    The first four rates are random, and the rest are proposed from earlier losses. ``best_loss``
    tracks the running minimum across trials.
    """
    with build_feature_feed(spark, sf_dir) as feed:
        settings = SearchSettings(n_trials=12, parallelism=2, n_random=4)
        trials = search_rate(HeadTrialLog(feed, method="relay"), settings)
    return trial_table(spark, trials).drop("accuracy", "error", "is_best")


def tune_then_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune the learning rate, refit on two workers with the best rate, and evaluate every split.

    The test split is not used for tuning or fitting, so its metrics are unbiased.
    """
    with build_feature_feed(spark, sf_dir, WORKERS) as feed:
        best = get_best_trial(HeadTrialLog(feed, method="relay").run_wave(GRID_RATES))
        if best is None:
            raise ValueError("no trial ended with a finite loss")
        head = fit_head(
            feed, Optimizer(best.lr), Schedule(workers=WORKERS), method="lockstep"
        ).head
    samples_df = inputs.read_valid_samples(spark, sf_dir).select(
        "split", "label_index", "features"
    )
    scored_df = scoring.score_heads(
        samples_df.filter(F.col("split").isNotNull()), {"tuned": head}
    )
    return scoring.evaluate(scored_df, ["split"]).select(
        "split", F.lit(best.lr).alias("best_lr"), "n_rows", "loss", "accuracy"
    )
